"""Helpers for writing column functions as Spark SQL strings.

Each Column API call takes several Py4J round trips to the JVM. Cleaning thirty columns that way takes longer than
running the job on a small table, whereas an entire SQL expression is parsed in one call.
"""

import re
from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql.functions import expr


class ColumnFunction:
    """A callable that returns a Column. ``sql`` returns the same expression as a string, for use in larger ones."""

    def __init__(self, sql: Callable[..., str]):
        self.sql = sql
        update_wrapper(self, sql)

    def __call__(self, *args, **kwargs) -> Column:
        return expr(self.sql(*args, **kwargs))


def column_function(sql: Callable[..., str]) -> ColumnFunction:
    """Decorate a function that takes column names or SQL expressions and returns a SQL expression."""
    return ColumnFunction(sql)


def literal(text: str) -> str:
    """Return ``text`` as a SQL string literal. ``{`` is also escaped, to prevent Spark's ``${name}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def sql_literal_list(*texts: str) -> str:
    """Return ``texts`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, texts))


def quoted(name: str) -> str:
    """Backtick-quote a column name from the input data so that it is safe to use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
