"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from helixrisk.functions.expressions import column_function, literal

# Suffix added to an input column whose name conflicts with one of a job's output columns.
DELIVERED_SUFFIX = "_delivered"


def rename_conflicting_columns(
    df: DataFrame, names: Iterable[str], suffix: str = DELIVERED_SUFFIX
) -> DataFrame:
    """Append ``suffix`` to each column that matches one of ``names`` (case-insensitive) until its name is unique."""
    reserved_names = {name.lower() for name in names}
    new_names = []
    used_names = reserved_names | {column.lower() for column in df.columns}
    for column in df.columns:
        if column.lower() in reserved_names:
            while column.lower() in used_names:
                column += suffix
            used_names.add(column.lower())
        new_names.append(column)
    return df if new_names == df.columns else df.toDF(*new_names)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name: ``name`` with underscores appended until unused in ``dfs`` (case-insensitive)."""
    used_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in used_names:
        name += "_"
    return name


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for conditions on expensive derived columns.

    Catalyst pushes a filter below the projection it depends on by inlining the projection's expressions, so every
    value would be parsed at least twice. Filtering with a generator avoids this because generators are not pushed down.
    """
    temp_col = unique_column_name("_kept", df)
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS {temp_col}"
    ).drop(temp_col)


def with_text_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any of ``names`` missing from ``df`` as null string columns, so missing columns are treated as blank."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in existing]
    return (
        df.withColumns(dict.fromkeys(missing, expr("string(NULL)"))) if missing else df
    )


@column_function
def first_that_holds(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the name of the first case whose condition is true, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise) if otherwise else 'NULL'} END"


def coalesce_zero(count: str) -> Column:
    """Replace nulls with 0 in a count column from the nullable side of an outer join."""
    return expr(f"coalesce({count}, 0)").alias(count)


def rechunk_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield a task's rows in chunks of ``size``, regardless of Spark's batch size; the last chunk may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer
