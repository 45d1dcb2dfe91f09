"""Helpers for adding result columns to a DataFrame with arbitrary column names.

A result column replaces any input column of the same name, compared case-insensitively. Operators that need temporary
columns nest the input in a single ``row`` struct to avoid name collisions.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, inline, lit, struct

from helixrisk.functions.expressions import quoted


def passthrough_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the quoted names of the columns whose lower-cased name is not in ``excluded``."""
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns. The struct is evaluated once, however its fields are used later."""
    fields = inline(array(struct_col))
    return df.select(*passthrough_columns(df, *df.select(fields).columns), fields)


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and add ``temp_cols`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns and append ``result_cols``."""
    input_cols = (
        f"row.{name}" for name in passthrough_columns(df.select("row.*"), *result_cols)
    )
    return df.select(
        *input_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def constant(values: object, data_type: str) -> Column:
    """Build a literal of SQL type ``data_type`` from nested lists, in a single call regardless of their size."""
    return from_json(lit(json.dumps(values)), data_type)
