"""Skew-safe top-N, row numbering and running totals that never shuffle all of a hot key's rows into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from helixrisk.functions.expressions import quoted
from helixrisk.operators.frames import unique_column_name
from helixrisk.staging import checkpoint_frame


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked by ``order``, with a ``rank`` column.

    Spark plans a filtered ``row_number`` as a group limit on both sides of the shuffle, so a hot key sends at most
    ``limit`` rows per map task. Unlike ``min_by`` over a struct, it also lets unused columns be pruned from the scan.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. As in :func:`top_n_per_key`, rows are limited before the shuffle."""
    rank_col = unique_column_name("_rank", df)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} = 1").drop(rank_col)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each entry in ``totals``.

    ``keys`` must be non-null and ``order`` must have no ties. Rows are range-partitioned evenly, so a hot key (or the
    whole dataset, if there are no keys) is summed by many tasks. Each partition then adds the total of the preceding
    partitions as an offset. Only a partition's first key can have an offset, which limits the broadcast to one row per
    partition.
    """
    partitioned = checkpoint_frame(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    group_cols = ["_slice", *keys]
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    if partitioned.rdd.getNumPartitions() <= 1:
        return local_totals.drop("_slice")

    offset_cols = {name: f"_carry_{name}" for name in totals}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(group_cols)
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in totals.items()))
        .withColumns(
            {
                offset_col: F.sum(offset_col).over(preceding_window)
                for offset_col in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )
    final_totals = {
        name: col(name) + zeroifnull(offset_col)
        for name, offset_col in offset_cols.items()
    }
    joined = local_totals.join(broadcast(offsets), group_cols, "left")
    return joined.withColumns(final_totals).select(*map(quoted, df.columns), *totals)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order``. Scales to arbitrarily skewed keys."""
    return with_running_totals(df, keys, order, {name: lit(1)})
