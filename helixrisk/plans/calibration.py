"""Fit the ensemble's calibration curve to observed outcomes and apply the saved curve to new scores."""

from pyspark.sql import DataFrame

from helixrisk.errors import InvalidInputError
from helixrisk.operators.calibration import fit_calibration_curve, with_calibration
from helixrisk.operators.ensemble import DEFAULT_WEIGHTS, Weights, best_predictions
from helixrisk.plans import prepared
from helixrisk.plans.quarantine import run_with_quarantine
from helixrisk.sources import filesystem
from helixrisk.sources.published import new_version, publish, require_current_version
from helixrisk.sources.tables import Inputs
from helixrisk.staging import staged

CURVE_TABLE = "calibration"
_PAIR_COLUMNS = ("row_id", "prediction_no", "gene", "drug_name", "weighted_prob")


def apply_calibration(
    inputs: Inputs, models: str, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Publish each pair's highest score with its calibrated toxicity probability from the saved curve.

    Outcome labels are not required, but ``weights`` must match the weights used to fit the curve.
    """
    spark = inputs.spark
    version_path = require_current_version(spark, f"{models}/{CURVE_TABLE}")
    fitted_weights = filesystem.read_json(spark, f"{version_path}/weights.json")
    if fitted_weights != list(weights):
        raise InvalidInputError(
            f"The curve in {models} was fitted with the weights {fitted_weights}"
        )

    def publish_calibrated_pairs() -> DataFrame:
        pairs = staged(
            best_predictions(prepared.load_predictions(inputs, weights)).select(
                *_PAIR_COLUMNS
            )
        )
        calibrated = with_calibration(
            pairs, spark.read.parquet(f"{version_path}/curve")
        )
        return publish(
            calibrated.select(*_PAIR_COLUMNS, "calibrated_prob"),
            f"{out}/calibrated_pairs",
        )

    return run_with_quarantine(
        inputs, out, ["scored_predictions"], publish_calibrated_pairs
    )


def calibrate(
    inputs: Inputs, models: str, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Fit the calibration curve to all input scores with an outcome, save it, and publish the calibrated pairs."""
    curve = fit_calibration_curve(prepared.load_predictions(inputs, weights))
    with new_version(inputs.spark, f"{models}/{CURVE_TABLE}") as version_path:
        curve.write.parquet(f"{version_path}/curve")
        filesystem.write_json(
            inputs.spark, f"{version_path}/weights.json", list(weights)
        )
    return apply_calibration(inputs, models, out, weights)
