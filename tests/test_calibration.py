"""Test the calibration curve against the max-min formula for isotonic regression, and its application to new scores."""

import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from helixrisk.errors import InvalidInputError
from helixrisk.operators.calibration import fit_calibration_curve, with_calibration
from helixrisk.plans.calibration import apply_calibration, calibrate
from helixrisk.sources.published import read_published
from helixrisk.sources.tables import Inputs
from tests.support import write_input_tables, score, collect_tuples

SCHEMA = "weighted_prob double, true_label int"


def reference_isotonic_fit(labelled: list[tuple[float, int]]) -> dict[float, float]:
    scores = sorted({value for value, _ in labelled})
    groups = [[label for value, label in labelled if value == prob] for prob in scores]
    cum_count, cum_toxic = (
        list(accumulate(map(agg, groups), initial=0)) for agg in (len, sum)
    )

    def min_mean(start: int, i: int) -> Fraction:
        return min(
            Fraction(
                cum_toxic[end] - cum_toxic[start], cum_count[end] - cum_count[start]
            )
            for end in range(i + 1, len(cum_count))
        )

    return {
        prob: float(max(min_mean(start, i) for start in range(i + 1)))
        for i, prob in enumerate(scores)
    }


def test_distributed_isotonic_fit_matches_reference(spark, many_partitions):
    rng = random.Random(1)
    scores = [0.5] * 100 + [rng.randint(10, 90) / 100 for _ in range(200)]
    labelled = [(value, int(rng.random() < value)) for value in scores]
    predictions = spark.createDataFrame(
        [*labelled, *((i / 250, None) for i in range(251))], SCHEMA
    )
    curve = fit_calibration_curve(predictions, scores_per_task=8, tasks_per_merge=3)
    expected = reference_isotonic_fit(labelled)
    assert collect_tuples(curve) == collect_tuples(
        fit_calibration_curve(predictions.repartition(5))
    )

    values, rates = np.array(
        collect_tuples(
            with_calibration(predictions, curve), "weighted_prob", "calibrated_prob"
        )
    ).T
    assert len(values) == 551 and np.allclose(
        rates, np.interp(values, list(expected), list(expected.values())), 0, 1e-12
    )
    assert (np.diff(rates) >= 0).all() and len(set(expected.values())) > 4


@pytest.mark.parametrize(("label", "rate"), [(None, None), (0, 0.0), (1, 1.0)])
def test_calibration_is_constant_for_single_class_and_null_without_labels(
    spark, label, rate
):
    predictions = spark.createDataFrame(
        [(0.0, None), (0.2, label), (0.7, label), (1.0, None)], SCHEMA
    )
    assert (
        collect_tuples(
            with_calibration(predictions, fit_calibration_curve(predictions)),
            "calibrated_prob",
        )
        == [(rate,)] * 4
    )


def test_saved_curve_calibrates_new_scores_only_with_matching_weights(
    spark, tmp_path, out
):
    weights = (1.0, 0.0, 0.0)
    model_dir = str(tmp_path / "models")
    observed = [
        score(i, "A", "x", value, label)
        for i, (value, label) in enumerate([(0.25, 0), (0.75, 1), ("?", 1)])
    ]
    calibrate(
        Inputs(
            spark,
            write_input_tables(tmp_path / "observed", scored_predictions=observed),
        ),
        model_dir,
        out,
        weights,
    )
    assert collect_tuples(
        read_published(spark, f"{out}/quarantine/scored_predictions"), "prediction_no"
    ) == [(2,)]

    new_inputs = Inputs(
        spark,
        write_input_tables(
            tmp_path / "later", scored_predictions=[score(1, "B", "x", 0.375)]
        ),
    )
    assert collect_tuples(
        apply_calibration(new_inputs, model_dir, out, weights),
        "gene",
        "calibrated_prob",
    ) == [("B", 0.25)]
    with pytest.raises(InvalidInputError, match="fitted with the weights"):
        apply_calibration(new_inputs, model_dir, out)
