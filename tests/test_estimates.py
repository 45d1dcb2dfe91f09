"""Test that approximate and fitted results stay within their stated error bounds."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from helixrisk.operators import metrics, tuning
from helixrisk.operators.ensemble import valid_predictions
from helixrisk.queries import genomes, genomes_sql, metrics_sql, release_sql
from helixrisk.queries import metrics as queries
from tests import brute_force
from tests.support import (
    create_input_df,
    rows,
    sample_dir,
    score,
    sql_rows,
    read_table_rows,
    collect_tuples,
)


def create_predictions_df(spark, records):
    return valid_predictions(create_input_df(spark, "scored_predictions", records))


def test_metrics_match_known_values(spark, many_partitions):
    cases = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]
    predictions_df = create_predictions_df(
        spark,
        [
            score(i, "A", "x", probability, label)
            for i, (label, probability) in enumerate(cases)
        ],
    )
    net_metrics = metrics.model_metrics(predictions_df).filter("model = 'net'").first()
    assert (net_metrics.auc, net_metrics.accuracy, net_metrics.log_loss) == (
        0.75,
        0.75,
        pytest.approx(0.4722880),
    )


def test_reports_return_all_rows_for_unlabelled_input(spark):
    unlabelled_df = create_predictions_df(spark, [score(1, "A", "x", 0.5)])
    assert (
        collect_tuples(
            metrics.model_metrics(unlabelled_df), "n_rows", "auc", "log_loss"
        )
        == [(0, None, None)] * 4
    )
    assert (
        collect_tuples(metrics.bounded_auc(unlabelled_df), "n_rows", "auc_low")
        == [(0, None)] * 4
    )
    assert (
        collect_tuples(
            tuning.evaluate_weight_grid(unlabelled_df),
            "n_rows",
            "accuracy",
            "n_changed",
        )
        == [(0, None, 0)] * 66
    )
    assert collect_tuples(tuning.fit_weights(unlabelled_df)) == [
        (0, None, None, None, None, None)
    ]


def test_auc_bounds_contain_exact_value(spark, data_dir):
    exact = {row["model"]: row for row in sql_rows(data_dir, metrics_sql.MODEL_METRICS)}
    estimates = rows(queries.approx_model_auc(spark, data_dir))
    assert len(estimates) == 4
    for estimate in estimates:
        assert estimate["n_rows"] == exact[estimate["model"]]["n_rows"]
        assert (
            estimate["auc_low"] - 1e-9
            <= exact[estimate["model"]]["auc"]
            <= estimate["auc_high"] + 1e-9
        )
        assert estimate["auc_high"] - estimate["auc_low"] <= 0.01


def test_auc_is_exact_for_tightly_clustered_scores(spark):
    clustered_df = create_predictions_df(
        spark, [score(i, "A", "x", 0.3 + i * 1e-9, int(i >= 20)) for i in range(40)]
    )
    assert (
        collect_tuples(metrics.bounded_auc(clustered_df), "auc_low", "auc_high")
        == [(1.0, 1.0)] * 4
    )


def test_risk_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    risks_by_drug = defaultdict(list)
    for row in sql_rows(data_dir, release_sql.ENSEMBLE_PREDICTIONS):
        risks_by_drug[row["drug_name"].lower()].append(row["weighted_prob"])
    quantile_rows = rows(queries.approx_risk_quantiles(spark, data_dir))
    assert {row["drug_key"]: row["n_rows"] for row in quantile_rows} == {
        drug: len(values) for drug, values in risks_by_drug.items()
    }
    for row in quantile_rows:
        values = np.array(risks_by_drug[row["drug_key"]])
        for name, quantile in metrics.RISK_QUANTILES.items():
            assert row[name] in values
            assert (
                np.mean(values <= row[name]) >= quantile - 0.005
                and np.mean(values < row[name]) <= quantile + 0.005
            )


@pytest.mark.parametrize(
    "noises",
    [
        (0.3, 0.35, 0.4),
        (0.05, 0.9, 0.9),
        (0.0, 0.5, 0.5),
        (0.3, 0.3, 5.0),
        (0.0, 0.0, 0.0),
    ],
)
def test_fitted_weights_are_no_worse_than_grid_search(spark, noises):
    rng = random.Random(9)
    labels = np.array([rng.randint(0, 1) for _ in range(300)])
    scores = np.array(
        [[rng.gauss(label, noise) for noise in noises] for label in labels]
    ).clip(0, 1)
    records = [
        {
            **score(i, "A", "x", 0, label),
            **dict(zip(("p_tree_a", "p_tree_b", "p_net"), map(str, row), strict=True)),
        }
        for i, (label, row) in enumerate(zip(labels, scores, strict=True))
    ]

    def log_loss(weights) -> float:
        return -np.mean(
            np.log(np.abs(1 - labels - (scores @ weights).clip(1e-6, 1 - 1e-6)))
        )

    fit = tuning.fit_weights(create_predictions_df(spark, records)).first()
    weights = np.array([fit.w_tree_a, fit.w_tree_b, fit.w_net])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert (fit.log_loss, fit.default_log_loss) == pytest.approx(
        (log_loss(weights), log_loss(np.array([0.4, 0.3, 0.3])))
    )
    assert fit.log_loss <= 1.0001 * min(
        log_loss(np.array([a, b, 100 - a - b]) / 100)
        for a in range(101)
        for b in range(101 - a)
    )


def test_distinct_variant_counts_are_within_five_percent(spark, data_dir):
    calls_by_level = defaultdict(list)
    for record in sql_rows(data_dir, genomes_sql.VCF_RECORDS):
        for allele in filter(
            None, map(brute_force.clean, record["alt"].upper().split(","))
        ):
            if record["chrom_short"] and record["pos"]:
                for level in (("all", ""), ("chromosome", record["chrom_short"])):
                    calls_by_level[level].append(
                        (
                            record["upload_id"],
                            (
                                record["chrom_short"],
                                record["pos"],
                                record["ref"],
                                allele,
                            ),
                        )
                    )
    estimates = {
        (row["level"], row["chrom_short"]): row
        for row in rows(genomes.approx_distinct_variants(spark, data_dir))
    }
    assert estimates.keys() == calls_by_level.keys()
    for level, row in estimates.items():
        num_uploads, num_variants = (
            len(set(values)) for values in zip(*calls_by_level[level], strict=True)
        )
        assert row["n_calls"] == len(calls_by_level[level])
        assert (row["n_uploads"], row["n_variants"]) == pytest.approx(
            (num_uploads, num_variants), rel=0.05, abs=2
        )


def test_frequent_variants_are_complete_with_exact_counts(spark):
    input_dir = sample_dir("sf0.01")
    num_files = len(
        {line["upload_id"] for line in read_table_rows(input_dir, "vcf_lines")}
    )
    counts = Counter(
        row["token"] for row in sql_rows(input_dir, genomes_sql.VCF_VARIANT_SIGNALS)
    )
    expected = [
        (token, n, num_files)
        for token, n in counts.items()
        if re.fullmatch("RS[0-9]+", token) and 100 * n >= num_files
    ]
    assert collect_tuples(genomes.approx_frequent_variants(spark, input_dir)) == sorted(
        expected
    )
