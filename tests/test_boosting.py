"""Test boosted tree training and scoring: job counts, independence from partitioning and parity with MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from helixrisk.models import boosting
from helixrisk.models.trees import TREE_A, TREE_B, fit_boosted_trees
from tests.support import jobs_of, generate_noisy_examples, collect_tuples


def test_training_runs_about_one_job_per_tree_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    examples = generate_noisy_examples(spark)
    settings = replace(TREE_A, trees=26)
    baseline = fit_boosted_trees(examples, settings)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 700)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", boosting.TREES_PER_REFRESH)
    with jobs_of(spark) as job_ids:
        partitioned = fit_boosted_trees(examples, settings)
    assert settings.trees < len(job_ids) < 3 * settings.trees
    assert partitioned.model.toDebugString == baseline.model.toDebugString


def test_leaf_values_are_mean_residuals_of_previous_trees(spark):
    examples = generate_noisy_examples(spark)
    trees, thresholds = boosting.grow_trees(examples, replace(TREE_B, trees=10))
    labels, features = map(
        np.array, zip(*examples.select("label", "features").collect(), strict=True)
    )
    signs = 2 * labels - 1
    margins = np.zeros(len(labels))
    for tree in trees:
        residuals = (
            4 * signs / (1 + np.exp(2 * signs * margins)) if tree.number else signs
        )
        leaves = tree.leaves(boosting.bin_numbers(features, thresholds))
        assert np.array_equal(tree.counts, np.bincount(leaves, minlength=64))
        assert tree.values == pytest.approx(
            np.bincount(leaves, residuals, 64) / tree.counts.clip(1), abs=1e-5
        )
        margins += tree.weight * tree.values[leaves]


def test_batch_scoring_matches_mllib(spark):
    examples = generate_noisy_examples(spark)
    trees = fit_boosted_trees(
        examples.filter("example_no < 150"), replace(TREE_B, trees=12)
    )
    scored = trees.with_probability(examples, "score").withColumn(
        "_vector", array_to_vector("features")
    )
    comparison = trees.model.transform(scored).select(
        "score", vector_to_array("probability")[1]
    )
    actual, expected = np.array(collect_tuples(comparison)).T
    assert actual == pytest.approx(expected, abs=1e-12)


def test_split_shared_by_many_trees_is_evaluated_once_per_batch(monkeypatch):
    class CountingArray(np.ndarray):
        comparisons = 0

        def __gt__(self, threshold):
            CountingArray.comparisons += 1
            return np.asarray(self) > threshold

    levels = ([boosting.Split(0, 1)], [None, boosting.Split(1, 0)])
    trees = [
        boosting.Tree(tree_no, 1.0, levels, np.arange(4.0)) for tree_no in range(50)
    ]
    matrix = np.array([[i % 4, i % 3] for i in range(21)], np.uint8)
    monkeypatch.setattr(
        boosting, "bin_numbers", lambda rows, _: rows.T.view(CountingArray)
    )
    margins = sum(boosting.margin_steps(trees, [], matrix))
    assert margins.tolist() == [
        50 * (2 + (i % 3 > 0)) if i % 4 > 1 else 0 for i in range(21)
    ]
    assert CountingArray.comparisons == 2


def test_many_partitions_aggregate_histograms_on_executors_and_produce_same_trees(
    spark, monkeypatch
):
    examples = generate_noisy_examples(spark)
    settings = replace(TREE_B, trees=3)
    baseline = fit_boosted_trees(examples, settings)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 150)
    monkeypatch.setattr(
        boosting,
        "_gathering_pass",
        lambda _: pytest.fail("Histograms left the executors"),
    )
    assert (
        fit_boosted_trees(examples, settings).model.toDebugString
        == baseline.model.toDebugString
    )
