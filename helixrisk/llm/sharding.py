"""Size-balanced sharding with sampled splitters. Uses only DataFrame functions.

Size-weighted sampling partitions the key space into many more ranges than shards (see ``ranges.py``), and each shard is
a run of consecutive ranges. Rows are shuffled once, into tasks that each cover a few adjacent ranges and are numbered
in key order. No task has to hold or sort a large shard, and the output files are already in order.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    xxhash64,
    zeroifnull,
)

from helixrisk.llm.ranges import (
    MAX_RANGES,
    RANGE_BYTES,
    find_range_index,
    compute_range_partitions,
)
from helixrisk.llm.rows import nest_row, constant, unnest_row

RANGES_PER_SHARD = 64
MAX_SHARDS = MAX_RANGES // 8
RECORD_OVERHEAD_BYTES = 8
_BALANCING_ITERATIONS = 50


def _shard_boundaries(range_sizes: Sequence[int], n_shards: int) -> list[int]:
    """Return the index of each shard's first range, followed by the total number of ranges.

    Each boundary starts at the range edge nearest to its quantile. It then moves iteratively to the edge midway between
    its neighbours, which spreads the skew from an unsplittable range across the surrounding shards.
    """
    edges = [0, *accumulate(range_sizes)]

    def find_nearest_edge(offset: float) -> int:
        upper = bisect_left(edges, offset)
        return (
            upper - 1
            if upper and offset - edges[upper - 1] < edges[upper] - offset
            else upper
        )

    boundaries = [
        *(find_nearest_edge(edges[-1] * shard / n_shards) for shard in range(n_shards)),
        len(range_sizes),
    ]
    for _ in range(_BALANCING_ITERATIONS):
        for shard in range(1, n_shards):
            boundaries[shard] = find_nearest_edge(
                (edges[boundaries[shard - 1]] + edges[boundaries[shard + 1]]) / 2
            )
    return boundaries


def shard_records(
    records: DataFrame,
    n_shards: int,
    key: Column,
    tie_breaker: Column,
    size: Column,
    max_group_share: float = 0.5,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the gapless position within the shard by ``key`` and ``tie_breaker``.

    Both sort keys are cast to long, with null treated as 0. A size that is null or below 1 counts as 1. Records with
    the same key go to the same shard unless they exceed ``max_group_share`` of a shard, in which case they can be split
    by the tie-breaker. Records with the same key and tie-breaker get consecutive slots. A shard is empty only if the
    records are too few or too large to fill every shard.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}.")
    point = array(*(zeroifnull(column.cast("bigint")) for column in (key, tie_breaker)))
    keyed_df = nest_row(
        records, point=point, size=greatest(size.cast("bigint"), lit(1))
    )
    ranges = compute_range_partitions(
        keyed_df,
        col("point"),
        col("size"),
        n_shards * RANGES_PER_SHARD,
        max_group_share / n_shards,
    )

    task_first_ranges, task_starts = [], []
    for shard, (low, high) in enumerate(
        pairwise(_shard_boundaries([stats.size for stats in ranges], n_shards))
    ):
        slot, remaining_bytes = 0, 0
        for stats in ranges[low:high]:
            if stats.size > remaining_bytes:
                task_first_ranges.append(stats)
                task_starts.append({"shard": shard, "slot": slot})
                remaining_bytes = RANGE_BYTES
            slot = slot + stats.rows
            remaining_bytes = remaining_bytes - stats.size
    task_start = get(
        constant(task_starts, "array<struct<shard: int, slot: bigint>>"), "task"
    )
    row_offset = row_number().over(Window.partitionBy("task").orderBy("point")) - 1
    partitioned_df = keyed_df.withColumn(
        "task", find_range_index(task_first_ranges, col("point"))
    ).repartitionById(len(task_starts) or 1, "task")
    return unnest_row(
        partitioned_df,
        size=col("size"),
        shard=task_start["shard"],
        slot=task_start["slot"] + row_offset,
    )


def shard_documents(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shard documents by byte size, in a pseudorandom order set by ``seed`` that keeps identical texts adjacent.

    A document's size is the UTF-8 byte length of its text (0 for null) plus :data:`RECORD_OVERHEAD_BYTES`. All rows are
    returned, including those with a null or duplicate ``doc_id``. Input columns are preserved unless a result column of
    the same name replaces them. Empty input produces empty output.
    """
    size = zeroifnull(octet_length("text")).cast("bigint") + RECORD_OVERHEAD_BYTES
    return shard_records(
        docs, n_shards, xxhash64(lit(seed), "text"), col("doc_id"), size
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``shard=<n>`` partitions to a new ``output_dir``. Reading a shard's files in name order gives slot order.

    This does not shuffle, so ``sharded_df`` must retain its original partitioning; selects and filters preserve it.
    Empty shards get no directory, and empty input produces no files.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
