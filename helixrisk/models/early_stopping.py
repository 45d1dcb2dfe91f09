"""Early stopping: select the training stage with the highest validation AUC."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from helixrisk.models.training_set import as_matrix
from helixrisk.operators.ensemble import THRESHOLD
from helixrisk.operators.frames import rechunk_batches
from helixrisk.operators.metrics import LOG_LOSS_EPSILON

MEASURES = ("auc", "accuracy", "log_loss")
# Each stage's scores are range-partitioned for ranking. These are the target rows per range and ranges per task.
RANGE_ROWS = 250_000
RANGES_PER_TASK = 16

_CHUNK_ROWS = 16_384
_TALLY = np.dtype([("score", "<f8"), ("rows", "<u2")])
_RUN_SCHEMA = "stage bigint, part bigint, negatives binary, positives binary, right bigint, loss double"
_RANGE_SCHEMA = "stage bigint, part bigint, negatives bigint, positives bigint, wins double, right bigint, loss double"

type StageScores = Callable[[np.ndarray], Iterable[np.ndarray]]


def total_log_loss(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the log loss summed over all rows."""
    return -np.log(
        np.abs(1 - labels - scores.clip(LOG_LOSS_EPSILON, 1 - LOG_LOSS_EPSILON))
    ).sum()


def _compute_range_boundaries(
    rows: DataFrame, scores: StageScores, ranges: int
) -> list[list[float]]:
    """Estimate each stage's range boundaries from sample quantiles. They affect load balancing only, never results."""

    def compute_quantiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_ROWS):
            scores_by_stage = scores(as_matrix(chunk["features"].combine_chunks()))
            quantiles = [
                np.quantile(stage_scores, np.arange(1, ranges) / ranges)
                for stage_scores in scores_by_stage
            ]
            yield pa.record_batch(
                {"borders": pa.array(quantiles, pa.list_(pa.float64()))}
            )

    sample_df = rows.coalesce(1).limit(min(_CHUNK_ROWS, 128 * ranges))
    return [
        row.borders
        for row in sample_df.mapInArrow(
            compute_quantiles, "borders array<double>"
        ).collect()
    ]


def _sorted_runs(scores: np.ndarray, borders: Sequence[float]) -> list[bytes]:
    values, counts = np.unique(scores, return_counts=True)
    score_counts = np.empty(len(values), _TALLY)
    score_counts["score"], score_counts["rows"] = values, counts
    return [
        run.tobytes() for run in np.split(score_counts, values.searchsorted(borders))
    ]


def _iter_score_runs(
    batches: Iterator[pa.RecordBatch], scores: StageScores, borders: list
) -> Iterator[pa.RecordBatch]:
    """Yield each class's distinct scores and their counts per chunk, stage and range.

    Only the first range carries the chunk's correct-prediction count and loss, so they are counted once.
    """
    for chunk in rechunk_batches(batches, _CHUNK_ROWS):
        labels, records = chunk["label"].to_numpy(), []
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for stage, probs in enumerate(
            scores(as_matrix(chunk["features"].combine_chunks()))
        ):
            sums = {
                "right": np.count_nonzero((probs >= THRESHOLD) == labels),
                "loss": total_log_loss(probs, labels),
            }
            runs = zip(
                *(
                    _sorted_runs(probs[indices], borders[stage])
                    for indices in class_indices
                ),
                strict=True,
            )
            for range_id, (negatives, positives) in enumerate(runs):
                records.append(
                    {
                        "stage": stage,
                        "part": range_id,
                        "negatives": negatives,
                        "positives": positives,
                        **sums,
                    }
                )
                sums = {"right": 0, "loss": 0.0}
        yield pa.RecordBatch.from_pylist(records)


def _compute_rank_stats(runs: pa.Table) -> pa.Table:
    """Aggregate one score range. ``wins`` is the Mann-Whitney U of positives over negatives; ties count as 0.5."""
    neg, pos = (
        np.frombuffer(b"".join(runs[column].to_pylist()), _TALLY)
        for column in ("negatives", "positives")
    )
    order = neg["score"].argsort()
    sorted_neg = neg["score"][order]
    cum_neg_counts = np.append(0, neg["rows"][order].cumsum(dtype=np.int64))
    neg_below = (
        sum(
            cum_neg_counts[sorted_neg.searchsorted(pos["score"], side)]
            for side in ("left", "right")
        )
        / 2
    )
    totals = {
        **{key: runs[key][0].as_py() for key in ("stage", "part")},
        "negatives": cum_neg_counts[-1],
        "positives": pos["rows"].sum(dtype=np.int64),
        "wins": (neg_below * pos["rows"]).sum(),
        **{name: np.sort(runs[name].to_numpy()).sum() for name in ("right", "loss")},
    }
    return pa.Table.from_pylist([totals])


def compute_stage_metrics(rows: DataFrame, scores: StageScores) -> list[dict]:
    """Compute the exact :data:`MEASURES` for every stage. ``scores`` maps a feature matrix to each stage's scores.

    Scores are shuffled as packed sorted runs rather than one row per example and stage. Returns an empty list if
    ``rows`` is empty.
    """
    ranges = ceil(rows.count() / RANGE_ROWS)
    if not ranges:
        return []
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.select("label", "features").coalesce(parallelism)
    borders = _compute_range_boundaries(rows, scores, ranges)
    n_groups = len(borders) * ranges
    preceding_negatives = F.sum("negatives").over(
        Window.partitionBy("stage").orderBy("part")
    ) - col("negatives")
    metrics_df = (
        rows.mapInArrow(
            partial(_iter_score_runs, scores=scores, borders=borders), _RUN_SCHEMA
        )
        .repartition(
            max(min(n_groups, parallelism), n_groups // RANGES_PER_TASK),
            "stage",
            "part",
        )
        .groupBy("stage", "part")
        .applyInArrow(_compute_rank_stats, _RANGE_SCHEMA)
        .withColumn(
            "wins", col("wins") + col("positives") * preceding_negatives.cast("double")
        )
        .groupBy("stage")
        .agg(
            expr(
                "try_divide(sum(wins), double(sum(positives)) * sum(negatives)) AS auc"
            ),
            expr("sum(`right`) / sum(positives + negatives) AS accuracy"),
            expr("sum(loss) / sum(positives + negatives) AS log_loss"),
        )
    )
    return [
        {name: row[name] for name in MEASURES} for row in sorted(metrics_df.collect())
    ]


def run_early_stopping[Stage](
    stages: Iterator[Stage],
    scores: Callable[[Sequence[Stage]], StageScores],
    validation: DataFrame,
    patience: int,
) -> tuple[list[Stage], list[dict], int]:
    """Consume ``stages`` until they are exhausted or AUC has not improved for ``patience`` consecutive stages.

    Returns the fitted stages, their :data:`MEASURES` and the index of the best stage (the earliest on ties). Training
    cannot stop until ``patience`` stages after the current best, so those are all fitted first and evaluated in one
    pass. If the validation set is missing a class, AUC is undefined and the last fitted stage is selected.
    """
    fitted, metrics, best_idx = [], [], 0
    while new_stages := list(islice(stages, best_idx + patience + 1 - len(fitted))):
        fitted += new_stages
        metrics += compute_stage_metrics(validation, scores(new_stages)) or [
            dict.fromkeys(MEASURES) for _ in new_stages
        ]
        if metrics[0]["auc"] is None:
            return fitted, metrics, len(fitted) - 1
        best_idx = int(np.argmax([stage_metrics["auc"] for stage_metrics in metrics]))
    return fitted, metrics, best_idx
