"""Model evaluation metrics: AUC, accuracy, log loss, the ROC curve and agreement between models.

Rows are first aggregated by distinct score. Only the resulting counts are sorted, and never in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    lower,
    percentile_approx,
    try_divide,
)

from helixrisk.functions.expressions import ColumnFunction, column_function
from helixrisk.operators.ensemble import MODELS, PROBABILITIES, VOTES, decision
from helixrisk.operators.frames import coalesce_zero
from helixrisk.operators.ranking import with_running_totals
from helixrisk.staging import checkpoint_frame

# Scores are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
LOG_LOSS_EPSILON = 1e-6
SCORE_COLUMN_BY_MODEL = dict(zip(MODELS, PROBABILITIES, strict=True)) | {
    "ensemble": "weighted_prob"
}
METRIC_COLUMNS = ("n_rows", "n_positive", "auc", "accuracy", "log_loss")

# Histogram bins per unit of log-odds for the approximate AUC, about 7,000 bins in total.
BINS_PER_LOGIT = 256
MAX_AUC_GAP = 0.01
RISK_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000


@column_function
def limited(score: str) -> str:
    """Clip the score so that it is at least :data:`LOG_LOSS_EPSILON` away from 0 and 1."""
    return f"least(greatest({score}, {LOG_LOSS_EPSILON}D), {1 - LOG_LOSS_EPSILON}D)"


@column_function
def log_loss(score: str, label: str) -> str:
    """Return the per-row log loss, or null if the label is null."""
    return f"-ln(abs(1 - {label} - {limited.sql(score)}))"


@column_function
def is_right(score: str, label: str) -> str:
    """Return 1 if the predicted class matches the label, 0 if it does not, or null if the label is null."""
    return f"int({decision.sql(score)} = {label})"


def filter_labelled_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions that have a ground-truth label."""
    return predictions.filter("true_label IS NOT NULL")


def unpivot_model_scores(predictions: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each prediction into four rows with the columns ``keys``, ``label``, ``model`` and ``score``."""
    score_cols = [
        col(column).alias(model) for model, column in SCORE_COLUMN_BY_MODEL.items()
    ]
    wide = predictions.select(*keys, col("true_label").alias("label"), *score_cols)
    return wide.unpivot([*keys, "label"], list(SCORE_COLUMN_BY_MODEL), "model", "score")


def _class_counts() -> list[Column]:
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def _concordant_pair_fraction(negatives_below: str) -> Column:
    """Return the fraction of concordant positive-negative pairs, given how many negatives rank below each positive."""
    return expr(
        f"try_divide(sum(positives * double({negatives_below})), double(sum(positives)) * sum(negatives))"
    )


def binary_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :data:`METRIC_COLUMNS` per key from ``label`` and ``score``. The AUC is exact; ties count as half."""

    def weighted_mean(metric: ColumnFunction) -> Column:
        weighted_sql = f"positives * {metric.sql('score', '1')} + negatives * {metric.sql('score', '0')}"
        return expr(f"sum({weighted_sql}) / sum(positives + negatives)")

    counts = scores.groupBy(*keys, "score").agg(*_class_counts())
    return (
        with_running_totals(
            counts, keys, ["score"], {"negatives_up_to": col("negatives")}
        )
        .groupBy(*keys)
        .agg(
            expr("sum(positives + negatives) AS n_rows"),
            expr("sum(positives) AS n_positive"),
            _concordant_pair_fraction("negatives_up_to - negatives / 2").alias("auc"),
            weighted_mean(is_right).alias("accuracy"),
            weighted_mean(log_loss).alias("log_loss"),
        )
    )


def _fill_missing_models(per_model: DataFrame, *count_cols: str) -> DataFrame:
    """Ensure that all four models appear in a report, even if there are no labelled rows."""
    models = per_model.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(SCORE_COLUMN_BY_MODEL))).alias("model")
    )
    return models.join(per_model, "model", "left").withColumns(
        {name: coalesce_zero(name) for name in count_cols}
    )


def model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics for the three models and the ensemble."""
    metrics = binary_metrics(
        unpivot_model_scores(filter_labelled_predictions(predictions)), ["model"]
    )
    return _fill_missing_models(metrics, "n_rows", "n_positive")


def metrics_by_gene(predictions: DataFrame) -> DataFrame:
    """Compute per-gene metrics for the three models and the ensemble."""
    return binary_metrics(
        unpivot_model_scores(filter_labelled_predictions(predictions), "gene"),
        ["gene", "model"],
    )


def bounded_auc(predictions: DataFrame, max_gap: float = MAX_AUC_GAP) -> DataFrame:
    """Approximate each model's AUC from a fixed-size histogram, with lower and upper bounds on the exact value.

    The only uncertainty comes from positive-negative pairs within a bin that contains different scores. If a model's
    scores are so concentrated that the bounds differ by more than ``max_gap``, its exact AUC is computed instead.
    """
    scores = unpivot_model_scores(filter_labelled_predictions(predictions))
    odds = limited("score") / (1 - limited("score"))
    negatives = col("negatives")
    cumulative_window = Window.partitionBy("model").orderBy("bin")
    bounds = checkpoint_frame(
        scores.groupBy("model", floor(log(odds) * BINS_PER_LOGIT).alias("bin"))
        .agg(
            *_class_counts(),
            (F.min("score") == F.max("score")).cast("int").alias("tied"),
        )
        .withColumn("below", F.sum(negatives).over(cumulative_window) - negatives)
        .groupBy("model")
        .agg(
            F.sum(col("positives") + negatives).alias("n_rows"),
            _concordant_pair_fraction("below + negatives * tied / 2").alias("auc_low"),
            _concordant_pair_fraction("below + negatives * (1 - tied / 2)").alias(
                "auc_high"
            ),
        )
    )
    imprecise_models = [
        row.model
        for row in bounds.filter(col("auc_high") - col("auc_low") > max_gap).collect()
    ]
    if imprecise_models:
        exact = binary_metrics(
            scores.filter(col("model").isin(imprecise_models)), ["model"]
        )
        bounds = bounds.filter(~col("model").isin(imprecise_models)).union(
            exact.select("model", "n_rows", "auc", "auc")
        )
    midpoint = (col("auc_low") + col("auc_high")) / 2
    return _fill_missing_models(
        bounds.select("model", "n_rows", midpoint.alias("auc"), "auc_low", "auc_high"),
        "n_rows",
    )


def threshold_curve(predictions: DataFrame) -> DataFrame:
    """Compute the ensemble's recall, false positive rate and precision at each distinct score, ranked highest first."""
    counts = checkpoint_frame(
        filter_labelled_predictions(predictions)
        .select(
            col("weighted_prob").alias("threshold"), col("true_label").alias("label")
        )
        .groupBy("threshold")
        .agg(*_class_counts())
    )
    total_positives, total_negatives = counts.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    totals = {
        "position": lit(1),
        "true_positives": col("positives"),
        "false_positives": col("negatives"),
    }
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return with_running_totals(counts, [], [desc("threshold")], totals).select(
        "position",
        "threshold",
        true_positives,
        false_positives,
        try_divide(true_positives, lit(total_positives or 0)).alias("recall"),
        try_divide(false_positives, lit(total_negatives or 0)).alias(
            "false_positive_rate"
        ),
        (true_positives / (true_positives + false_positives)).alias("precision"),
    )


def model_agreement(predictions: DataFrame) -> DataFrame:
    """Compute counts and the observed toxicity rate for each combination of model votes and ensemble decisions."""
    return predictions.groupBy(*VOTES, "weighted_pred", "majority_pred").agg(
        count("*").alias("n_rows"),
        count_distinct("row_id").alias("n_pairs"),
        count("true_label").alias("n_labelled"),
        count_if(col("true_label") == 1).alias("n_toxic"),
        avg("true_label").alias("toxic_rate"),
        avg("weighted_prob").alias("mean_weighted_prob"),
    )


def risk_quantiles(predictions: DataFrame) -> DataFrame:
    """Approximate the median and upper quantiles of the ensemble's risk score per drug, using mergeable sketches."""
    quantiles = percentile_approx(
        "weighted_prob", list(RISK_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return predictions.groupBy(lower("drug_name").alias("drug_key")).agg(
        count("*").alias("n_rows"),
        *(quantiles[i].alias(name) for i, name in enumerate(RISK_QUANTILES)),
    )
