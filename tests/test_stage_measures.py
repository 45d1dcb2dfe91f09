"""Tests that metrics computed for all stages at once match those computed per stage."""

import pytest

from helixrisk.models import early_stopping
from helixrisk.operators.metrics import binary_metrics
from tests.support import generate_noisy_examples, rows


@pytest.mark.parametrize("range_rows", [early_stopping.RANGE_ROWS, 300])
def test_stage_metrics_match_binary_metrics_with_tied_scores(
    spark, monkeypatch, range_rows
):
    monkeypatch.setattr(early_stopping, "RANGE_ROWS", range_rows)
    examples_df = generate_noisy_examples(spark)
    stage_scores_df = examples_df.selectExpr(
        "label", "posexplode(transform(features, x -> x / 512)) AS (stage, score)"
    )
    expected = rows(
        binary_metrics(stage_scores_df, ["stage"])
        .orderBy("stage")
        .select(*early_stopping.MEASURES)
    )
    assert early_stopping.compute_stage_metrics(
        examples_df, lambda batch: batch.T.astype(float) / 512
    ) == [pytest.approx(stage_metrics, rel=1e-12) for stage_metrics in expected]
    assert (
        early_stopping.compute_stage_metrics(
            examples_df.limit(0), lambda batch: batch.T
        )
        == []
    )
