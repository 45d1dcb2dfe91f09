"""Size-balanced range partitioning with sampled splitters. Uses only DataFrame functions.

A row's position in the key space is a *point*, an array of two longs: its key, and a tie-breaker that allows a hot key
to be split. Unlike ``repartitionByRange``, the partitioning is weighted by size, is deterministic across jobs, and
includes the exact row count of each range, which callers use to compute global positions.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from helixrisk.llm.rows import constant
from helixrisk.staging import staged

type Point = tuple[int, int]

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
RANGE_BYTES = 64 << 20
# These two limit the data collected to the driver. Beyond MAX_RANGES, ranges grow instead and their sorts spill.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 8
OVERFULL_FACTOR = 3


class RangeStats(NamedTuple):
    """A range's minimum and maximum points, exact row count and total size."""

    first: Point
    last: Point
    rows: int
    size: int

    @property
    def single_key(self) -> bool:
        return self.first[0] == self.last[0]


def _search_splitters(splitters: Sequence[Point], point: Column) -> Column:
    """Count the sorted ``splitters`` that are less than or equal to ``point``, using binary search."""
    splitter_array = constant(splitters, "array<array<bigint>>")
    steps = constant(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda pos, step: when(
            get(splitter_array, pos + step - 1) <= point, pos + step
        ).otherwise(pos),
    )


def find_range_index(ranges: Sequence[RangeStats], point: Column) -> Column:
    """Return the index of the range that contains ``point``."""
    return _search_splitters([stats.first for stats in ranges[1:]], point)


def _collect_range_stats(points: DataFrame, splitters: set[Point]) -> list[RangeStats]:
    totals = points.groupBy(
        _search_splitters(sorted(splitters), col("point")).alias("range")
    ).agg(F.min("point"), F.max("point"), F.sum("rows"), F.sum("size"))
    return sorted(
        RangeStats(tuple(first), tuple(last), rows, size)
        for _, first, last, rows, size in totals.collect()
    )


def _quantile_splitters(weights: Counter[Point], target_size: float) -> Iterator[Point]:
    """Yield a splitter whenever the accumulated weight exceeds ``target_size``. A heavier key gets its own range."""
    running_weight = 0.0
    for (key, tie_breaker), weight in sorted(weights.items()):
        if running_weight + weight > target_size:
            yield key, tie_breaker
            running_weight = 0.0
        running_weight += weight
        if weight > target_size and tie_breaker == LOWEST and key < HIGHEST:
            yield key + 1, LOWEST
            running_weight = 0.0


def _sample_splitters(
    points: DataFrame,
    ranges: list[RangeStats],
    overfull_indices: list[int],
    target_size: float,
    seed: int,
) -> set[Point]:
    """Choose splitters within the overfull ranges from a size-weighted sample of points."""
    stride = target_size / SAMPLES_PER_RANGE
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "point"), 11) / float(1 << 53)
    sample = (
        points.filter(uniform_hash * stride < col("size"))
        .withColumn("range", find_range_index(ranges, col("point")))
        .filter(f"range IN ({', '.join(map(str, overfull_indices))})")
    )
    lower_bounds = [stats.first for stats in ranges]

    def to_splitter(point: Point) -> Point:
        return (
            point
            if ranges[bisect_right(lower_bounds, point) - 1].single_key
            else (point[0], LOWEST)
        )

    weights: Counter[Point] = Counter()
    for point, size in sample.select("point", "size").collect():
        weights[to_splitter(tuple(point))] += max(size, stride)
    # Also split off each range's last key, which guarantees progress regardless of the sample.
    return {
        *_quantile_splitters(weights, target_size),
        *(to_splitter(ranges[index].last) for index in overfull_indices),
    }


def compute_range_partitions(
    df: DataFrame,
    point: Column,
    size: Column,
    min_ranges: int,
    whole_key_share: float = 0.0,
) -> list[RangeStats]:
    """Return the sorted, non-empty ranges of ``df``: about ``min_ranges``, or more to keep each near RANGE_BYTES.

    Ranges are sampled, measured over all rows and subdivided until none is overfull. A key is split only if it holds
    more than ``whole_key_share`` of the total size, and equal points are never split. ``size`` must be positive.
    """
    points = staged(
        df.select(point.alias("point"), size.alias("size"))
        .groupBy("point")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    )
    ranges = _collect_range_stats(points, set())
    total_size = sum(stats.size for stats in ranges)
    target_size = total_size / min(
        MAX_RANGES, max(min_ranges, total_size / RANGE_BYTES)
    )

    def is_overfull(stats: RangeStats) -> bool:
        limit = max(
            OVERFULL_FACTOR * target_size,
            whole_key_share * total_size if stats.single_key else 0,
        )
        return stats.size > limit and stats.first != stats.last

    seeds = count()
    while overfull_indices := [
        index for index, stats in enumerate(ranges) if is_overfull(stats)
    ]:
        new_splitters = _sample_splitters(
            points, ranges, overfull_indices, target_size, next(seeds)
        )
        ranges = _collect_range_stats(
            points, new_splitters | {stats.first for stats in ranges}
        )
    return ranges
