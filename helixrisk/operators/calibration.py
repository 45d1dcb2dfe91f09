"""Isotonic calibration that maps ensemble scores to observed toxicity rates.

The pool adjacent violators algorithm (PAVA) yields the same pools regardless of merge order. Range partitions of the
distinct scores are therefore pooled in parallel, and the results are merged in rounds until one partition remains.
Pools have distinct rates, so n rows yield at most about n^(2/3) pools, and about n^(1/3) in practice. Counts remain
integers throughout, so the curve does not depend on how the input is partitioned.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from helixrisk.operators.frames import rename_conflicting_columns
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import with_running_totals
from helixrisk.staging import staged

SCORES_PER_TASK = 2_000_000
TASKS_PER_MERGE = 32

_CURVE_SCHEMA = "pool bigint, low double, high double, n_rows bigint, n_toxic bigint"


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent pools, sorted by score, until their rates are strictly increasing."""
    pools: list[tuple[float, float, int, int]] = []
    for batch in batches:
        for low, high, n_rows, n_toxic in zip(*batch.to_pydict().values(), strict=True):
            while pools and pools[-1][3] * n_rows >= n_toxic * pools[-1][2]:
                low, _, prev_n_rows, prev_n_toxic = pools.pop()
                n_rows = n_rows + prev_n_rows
                n_toxic = n_toxic + prev_n_toxic
            pools.append((low, high, n_rows, n_toxic))
    if pools:
        columns = (range(1, len(pools) + 1), *zip(*pools, strict=True))
        yield pa.record_batch(
            list(map(pa.array, columns)), ["pool", "low", "high", "n_rows", "n_toxic"]
        )


def fit_calibration_curve(
    predictions: DataFrame,
    scores_per_task: int = SCORES_PER_TASK,
    tasks_per_merge: int = TASKS_PER_MERGE,
) -> DataFrame:
    """Fit a least-squares isotonic curve to the non-null ``true_label`` values. The curve is empty if there are none.

    Each ``pool``, numbered from 1, covers scores from ``low`` to ``high`` and has ``rate = n_toxic / n_rows``.
    ``scores_per_task`` and ``tasks_per_merge`` only control partitioning and do not affect the result.
    """
    pools = staged(
        predictions.filter("true_label IS NOT NULL")
        .groupBy("weighted_prob")
        .agg(count("*").alias("n_rows"), F.sum("true_label").alias("n_toxic"))
        .selectExpr(
            "weighted_prob AS low", "weighted_prob AS high", "n_rows", "n_toxic"
        )
    )

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        return staged(
            df.drop("pool")
            .sortWithinPartitions("low")
            .mapInArrow(_pool_adjacent_violators, _CURVE_SCHEMA)
        )

    n_partitions = max(2, math.ceil(pools.count() / scores_per_task))
    while n_partitions > 1:
        pools = merge_within_partitions(pools.repartitionByRange(n_partitions, "low"))
        n_partitions = math.ceil(n_partitions / max(2, tasks_per_merge))
    return merge_within_partitions(pools.repartition(1)).withColumn(
        "rate", col("n_toxic") / col("n_rows")
    )


def with_calibration(rows: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` by evaluating ``curve`` at each row's ``weighted_prob``; null if the curve is empty.

    Values are linearly interpolated between adjacent pools and clamped outside the curve's range. Scores are assigned
    to pools by sorting them together with the pool boundaries, so neither input has to be small.
    """
    scores = rows.selectExpr("weighted_prob", "0 AS opens_pool").dropna().distinct()
    scores_and_boundaries = scores.union(
        curve.filter("pool > 1").selectExpr("low", "1")
    )
    boundary_counts = with_running_totals(
        scores_and_boundaries,
        [],
        ["weighted_prob", desc("opens_pool")],
        {"opened": col("opens_pool")},
    )
    next_pools = curve.selectExpr(
        "pool - 1 AS pool", "low AS next_low", "rate AS next_rate"
    )
    segments = curve.join(next_pools, "pool", "left")
    interpolated_rate = "least(next_rate, rate + (next_rate - rate) * ((weighted_prob - high) / (next_low - high)))"
    score_pools = boundary_counts.filter("opens_pool = 0").selectExpr(
        "weighted_prob", "opened + 1 AS pool"
    )
    calibrated_scores = skew_safe_join(score_pools, segments, ["pool"]).selectExpr(
        "weighted_prob",
        f"if(weighted_prob > high AND next_low IS NOT NULL, {interpolated_rate}, rate) AS calibrated_prob",
    )
    return skew_safe_join(
        rename_conflicting_columns(rows, ["calibrated_prob"]),
        calibrated_scores,
        ["weighted_prob"],
        "left",
    )
