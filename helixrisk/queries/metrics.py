"""Queries for model evaluation, ensemble weight tuning and calibration."""

from pyspark.sql import DataFrame, SparkSession

from helixrisk.operators import metrics, tuning
from helixrisk.plans import calibration, prepared
from helixrisk.queries.workspace import create_run
from helixrisk.sources.tables import Inputs


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared.load_predictions(Inputs(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, accuracy and log loss for the three models and the ensemble."""
    return metrics.model_metrics(_load_predictions(spark, data_dir))


def model_metrics_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, accuracy and log loss per gene to identify where a model underperforms."""
    return metrics.metrics_by_gene(_load_predictions(spark, data_dir))


def ensemble_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble's full ROC and precision-recall curves for choosing a toxicity threshold."""
    return metrics.threshold_curve(_load_predictions(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and observed outcomes for each combination of model, majority and weighted predictions."""
    return metrics.model_agreement(_load_predictions(spark, data_dir))


def ensemble_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search ensemble weights in steps of 0.1, reporting accuracy, log loss and changed predictions."""
    return tuning.evaluate_weight_grid(_load_predictions(spark, data_dir))


def ensemble_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three ensemble weights by minimising log loss on labelled predictions."""
    return tuning.fit_weights(_load_predictions(spark, data_dir))


def ensemble_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's ensemble score and its probability calibrated to observed toxicity rates."""
    inputs, output_dir = create_run(spark, data_dir)
    return calibration.calibrate(inputs, f"{output_dir}/models", output_dir)


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC from a histogram, with guaranteed bounds, for monitoring very large score tables."""
    return metrics.bounded_auc(_load_predictions(spark, data_dir))


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the ensemble risk score for each drug."""
    return metrics.risk_quantiles(_load_predictions(spark, data_dir))
