"""Test which rows are rescored when computing feature importance."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from helixrisk.models.diagnostics import feature_importance
from helixrisk.operators.ensemble import PROBABILITIES


def test_rescores_only_rows_changed_by_median_substitution(spark):
    examples_df = spark.range(10).selectExpr(
        "id AS example_no",
        "'pair' AS row_id",
        "'G' AS gene",
        "'d' AS drug_name",
        "array(float(id < 2), float(7)) AS features",
    )
    rescored_counts = []

    def score(df: DataFrame) -> DataFrame:
        return df.withColumns(
            dict.fromkeys(PROBABILITIES, col("features")[0] * 0.6 + 0.2)
        )

    def rescore(df: DataFrame) -> DataFrame:
        rescored_counts.append(df.count())
        return score(df)

    scorer = SimpleNamespace(
        schema=SimpleNamespace(names=["rare", "constant"]),
        score=score,
        score_encoded=rescore,
    )
    result = feature_importance(examples_df, scorer).collect()
    assert rescored_counts == [2]
    assert {
        (row.level, row.feature): (
            row.n_examples,
            row.importance,
            row.flip_share,
            row.rank,
        )
        for row in result
    } == {
        (level, feature): pytest.approx(expected)
        for level in ("all", "pair")
        for feature, expected in {
            "rare": (10, 0.12, 0.2, 1),
            "constant": (10, 0, 0, 2),
        }.items()
    }
