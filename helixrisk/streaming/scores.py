"""Streaming jobs for scored predictions. There is no watermark: late data is kept, and state is one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, max_by, struct

from helixrisk.functions.dates import utc_day
from helixrisk.operators.ensemble import (
    DECISION_COLUMNS,
    DEFAULT_WEIGHTS,
    Weights,
    decision,
    invalid_predictions,
    strength,
    valid_predictions,
)
from helixrisk.operators.metrics import is_right, log_loss, unpivot_model_scores
from helixrisk.sources.tables import Inputs
from helixrisk.streaming.running import (
    CATCH_UP_TRIGGER,
    StreamTrigger,
    StreamingJob,
    append_to_files,
    upsert_changes,
)


def _quarantine_invalid_predictions(
    predictions_stream: DataFrame, out: str, name: str, pace: StreamTrigger
) -> StreamingJob:
    return append_to_files(
        invalid_predictions(predictions_stream), out, f"quarantine/{name}", pace
    )


def track_best_predictions(
    inputs: Inputs,
    out: str,
    weights: Weights = DEFAULT_WEIGHTS,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> StreamingJob:
    """Maintain the top-ranked prediction for each pair from a stream of scored predictions."""
    predictions_stream = inputs.stream("scored_predictions", pace.files_per_batch)
    best_df = (
        valid_predictions(predictions_stream, weights)
        .groupBy("row_id")
        .agg(
            max_by(
                struct("prediction_no", "gene", "drug_name", *DECISION_COLUMNS),
                strength(),
            ).alias("best"),
            count("*").alias("n_predictions"),
            F.max(utc_day("scored_at")).alias("last_scored_day"),
        )
        .select("row_id", "best.*", "n_predictions", "last_scored_day")
    )
    name = "best_predictions"
    return upsert_changes(best_df, out, name, ["row_id"], pace).alongside(
        _quarantine_invalid_predictions(predictions_stream, out, name, pace)
    )


def track_daily_metrics(
    inputs: Inputs,
    out: str,
    weights: Weights = DEFAULT_WEIGHTS,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> StreamingJob:
    """Maintain each model's daily toxic rate, accuracy and log loss. Late data updates the day it was scored on."""
    predictions_stream = inputs.stream("scored_predictions", pace.files_per_batch)
    daily_metrics_df = (
        unpivot_model_scores(
            valid_predictions(predictions_stream, weights).withColumn(
                "day", utc_day("scored_at")
            ),
            "day",
        )
        .groupBy("day", "model")
        .agg(
            count("*").alias("n_rows"),
            avg("score").alias("mean_score"),
            avg(decision("score")).alias("toxic_share"),
            count("label").alias("n_labelled"),
            avg(is_right("score", "label")).alias("accuracy"),
            avg(log_loss("score", "label")).alias("log_loss"),
        )
    )
    name = "daily_metrics"
    return upsert_changes(
        daily_metrics_df, out, name, ["day", "model"], pace
    ).alongside(_quarantine_invalid_predictions(predictions_stream, out, name, pace))
