"""Tests for cluster resource usage and parallelism during model training and loading."""

import re
from threading import Barrier

import pytest

from helixrisk.models.boosting import BoostingSettings, num_tasks_per_pass
from helixrisk.models.diagnostics import out_of_fold_scores
from helixrisk.models.folder import ModelStore
from helixrisk.models.network import NetworkSettings, fit_network
from helixrisk.models.training_set import TrainingSet
from helixrisk.operators.ensemble import MODELS
from helixrisk.plans import training
from tests.support import generate_noisy_examples, collect_tuples


@pytest.mark.parametrize(
    ("n_rows", "tasks"),
    [(100, 1), (70_000, 2), (700_000, 4), (3_000_000, 12), (20_000_000, 24)],
)
def test_tasks_per_pass_scale_with_row_count(n_rows, tasks):
    assert num_tasks_per_pass(n_rows, 12) == tasks


def test_cores_are_reserved_only_for_short_tree_passes_without_changing_network_weights(
    spark,
):
    cases = [(700_000, MODELS), (700_000, ["net"]), (20_000_000, MODELS)]
    assert [
        training._allocate_tree_cores(n_train, 12, model_names)
        for n_train, model_names in cases
    ] == [4, 0, 0]
    training_set = TrainingSet.of(generate_noisy_examples(spark, 18_000), 5)
    all_cores_model, fewer_cores_model = (
        fit_network(training_set, NetworkSettings(max_epochs=1), reserved_cores)[0]
        for reserved_cores in (0, 3)
    )
    assert all_cores_model.weights.tolist() == fewer_cores_model.weights.tolist()


def test_classifiers_are_loaded_concurrently(spark, out, monkeypatch):
    load_barrier = Barrier(len(MODELS), timeout=30)

    def fake_load_classifier(_: ModelStore, name: str) -> str:
        load_barrier.wait()
        return name

    monkeypatch.setattr(ModelStore, "load_classifier", fake_load_classifier)
    for method in ("has", "fits_schema", "load_lookup", "load_schema"):
        monkeypatch.setattr(ModelStore, method, lambda *_: True)
    assert ModelStore(spark, out).load_scorer().classifiers == {
        name: name for name in MODELS
    }


def test_fold_scoring_uses_partition_pruning(spark):
    examples_df = generate_noisy_examples(spark)
    scores_df = out_of_fold_scores(examples_df, BoostingSettings(2, 2))
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"PartitionFilters: \[[^]]*fold#\d+ = (\d)", plan) == ["0", "1"]
    assert scores_df.columns == ["example_no", "row_id", "fold", "label", "probability"]
    assert collect_tuples(scores_df, "example_no", "row_id", "label") == collect_tuples(
        examples_df, "example_no", "row_id", "label"
    )
