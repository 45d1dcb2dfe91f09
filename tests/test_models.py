"""Tests for training, persisting and scoring the classifiers, evaluated on held-out data."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.models import training_set
from helixrisk.models.diagnostics import FOLD_BOOSTING_SETTINGS, out_of_fold_scores
from helixrisk.models.folder import ModelStore
from helixrisk.models.network import (
    Network,
    NetworkSettings,
    fit_network,
    loss_gradient,
)
from helixrisk.models.training_set import TrainingSet
from helixrisk.models.trees import (
    TREE_A,
    TREE_B,
    BoostingSettings,
    fit_boosted_trees,
    fit_trees,
)
from helixrisk.operators.ensemble import MODELS, PROBABILITIES
from helixrisk.operators.examples import filter_labelled_examples, stratified_split
from helixrisk.operators.features import encode
from helixrisk.plans import analysis, prepared, training
from helixrisk.plans.features import save_feature_schema
from helixrisk.queries import features_sql, genomes_sql, release_sql
from helixrisk.queries import training as queries
from helixrisk.sources.published import read_published, read_report
from helixrisk.sources.tables import Inputs
from helixrisk.staging import staged
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    write_input_tables,
    only,
    rows,
    sample_dir,
    sql_rows,
    read_table_rows,
    collect_tuples,
)

# Production settings with fewer trees.
FAST_TRAINING_OPTIONS = training.TrainingOptions(
    tree_a=replace(TREE_A, trees=20), tree_b=replace(TREE_B, trees=20)
)
MINIMAL_TRAINING_OPTIONS = training.TrainingOptions(
    tree_a=replace(TREE_A, trees=2),
    tree_b=replace(TREE_B, trees=2),
    net=NetworkSettings(max_epochs=2),
)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.fixture(scope="module")
def sample(spark) -> Inputs:
    return Inputs(spark, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def models(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def fitted(sample, models) -> pd.DataFrame:
    return training.train_models(
        sample, models, options=FAST_TRAINING_OPTIONS
    ).toPandas()


@pytest.fixture(scope="module")
def scored(sample, models, fitted, tmp_path_factory) -> list[dict]:
    return rows(
        training.score_examples(sample, models, str(tmp_path_factory.mktemp("scored")))
    )


@pytest.fixture(scope="module")
def as_delivery(scored, tmp_path_factory) -> str:
    """Write the sample tables with the trained models' scores as the scored_predictions input."""
    string_columns = (
        "gene",
        "drug_name",
        *PROBABILITIES,
        *(f"y_{name}" for name in MODELS),
    )
    predictions = [
        {
            "prediction_no": row["example_no"],
            "scored_at": BASE_TIMESTAMP,
            **{name: str(row[name]) for name in string_columns},
        }
        for row in scored
    ]
    other_tables = {
        table: read_table_rows(sample_dir("sf0.01"), table)
        for table in ("evidence", "uploads", "vcf_lines")
    }
    return write_input_tables(
        tmp_path_factory.mktemp("delivery"),
        scored_predictions=predictions,
        **other_tables,
    )


@pytest.fixture(scope="module")
def split_sample(sample, models, fitted):
    schema = ModelStore(sample.spark, models).load_schema()
    return staged(
        stratified_split(
            encode(filter_labelled_examples(prepared.load_examples(sample)), schema)
        )
    )


def make_separable_examples(
    spark, label_expr: str = "int(id % 7 > 3)", size: int = 400
):
    return spark.range(size).selectExpr(
        "id AS example_no",
        f"{label_expr} AS label",
        "if(id % 5 = 0, 'validation', 'train') AS split",
        "array(float(id % 7), float(id % 3), if(id = 1, float('Infinity'), float(0))) AS features",
    )


@pytest.mark.parametrize(
    ("name", "floor"), [("tree_a", 0.75), ("tree_b", 0.75), ("net", 0.7)]
)
def test_validation_auc_meets_threshold_and_is_reported(
    spark, fitted, models, name, floor
):
    held_out = fitted.query("model == @name and split == 'validation'")
    assert len(held_out) >= 500
    assert read_report(spark, f"{models}/reports/{name}")["auc"] == pytest.approx(
        auc(held_out.label, held_out.score)
    )
    assert auc(held_out.label, held_out.score) >= floor


def test_saved_models_have_expected_hyperparameters(spark, fitted, models):
    store = ModelStore(spark, models)
    assert (TREE_A.trees, TREE_B.trees, TREE_B.depth, TREE_B.row_share) == (
        400,
        500,
        6,
        1,
    )
    model_a = store.load_classifier("tree_a").model
    assert (
        model_a.getNumTrees,
        model_a.getMaxDepth(),
        model_a.getSubsamplingRate(),
    ) == (FAST_TRAINING_OPTIONS.tree_a.trees, 5, 0.8)
    assert (
        store.load_classifier("tree_b").n_trees
        == store.load_card("tree_b")["n_trees"]
        <= FAST_TRAINING_OPTIONS.tree_b.trees
    )
    assert list(store.load_classifier("net").sizes) == [
        store.load_card("net")["input_width"],
        128,
        64,
        32,
        1,
    ]
    unlabelled_df = read_published(spark, f"{models}/quarantine/unlabelled_examples")
    assert collect_tuples(unlabelled_df.select("reason").distinct()) == [
        ("label_blank",),
        ("label_invalid",),
    ]


def test_early_stopping_waits_ten_epochs_and_keeps_best_epoch(spark, fitted, models):
    card = ModelStore(spark, models).load_card("net")
    curve = pd.DataFrame(card["curve"])
    best = curve.loc[curve.auc.idxmax()]
    assert list(curve.epoch) == list(range(1, min(best.epoch + 10, 100) + 1))
    assert list(curve.epoch[curve.is_best]) == [best.epoch]
    assert card["validation"]["auc"] == pytest.approx(best.auc)
    assert curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]


def test_scores_are_unchanged_after_save_and_load(fitted, scored):
    after = pd.DataFrame(scored).set_index("example_no")
    assert len(after) == len(
        sql_rows(sample_dir("sf0.01"), features_sql.FEATURES_ENCODE)
    )
    for name, before in fitted.set_index("example_no").groupby("model"):
        assert np.allclose(
            after.loc[before.index, f"p_{name}"], before.score, rtol=0, atol=1e-6
        )
        assert (after[f"y_{name}"] == (after[f"p_{name}"] >= 0.5)).all()


def test_release_training_reuses_saved_models(sample, models, as_delivery, out):
    expected = sql_rows(as_delivery, release_sql.RELEASE_FROM_SCORES)
    for _ in range(2):
        assert_same_rows(
            rows(
                training.release_training(
                    sample, models, out, FAST_TRAINING_OPTIONS, strict=True
                ).select(*expected[0])
            ),
            expected,
        )
    assert [len(list(Path(models, name).glob("v*"))) for name in MODELS] == [1, 1, 1]
    assert len(list(Path(out, training.SCORED).glob("v*"))) == 1


def test_retraining_publishes_new_release(inputs, out):
    def run_release() -> list[tuple]:
        return collect_tuples(
            training.release_training(
                inputs, f"{out}/models", out, MINIMAL_TRAINING_OPTIONS
            ),
            "row_id",
            "weighted_prob",
        )

    before = run_release()
    save_feature_schema(inputs, f"{out}/models", exclude=["pmid_n"])
    assert run_release() != before
    assert [
        len(list(Path(out, table).glob("v*"))) for table in (training.SCORED, "release")
    ] == [2, 2]


def test_live_analysis_matches_analysis_of_precomputed_scores(
    sample, models, as_delivery, out
):
    expected = sql_rows(as_delivery, genomes_sql.VCF_ANALYSIS)
    assert_same_rows(
        rows(analysis.analyse_genomes_live(sample, models, out).select(*expected[0])),
        expected,
    )


def test_importance_is_mean_absolute_score_change_when_feature_is_masked(
    spark, sample, models, scored, out
):
    importance = training.explain_ensemble(sample, models, out).toPandas()
    overall = importance.query("level == 'all'").set_index("feature")
    assert sorted(overall.index) == sorted(features_sql.FIELDS)
    assert len(importance) == (len({row["row_id"] for row in scored}) + 1) * len(
        overall
    )

    top_feature = overall.importance.idxmax()
    matrix = np.array(
        [
            row["features"]
            for row in sql_rows(sample_dir("sf0.01"), features_sql.FEATURES_ENCODE)
        ]
    )
    masked_matrix = matrix.copy()
    feature_idx = features_sql.FIELDS.index(top_feature)
    masked_matrix[:, feature_idx] = np.quantile(
        matrix[:, feature_idx], 0.5, method="inverted_cdf"
    )
    combined_df = spark.createDataFrame(
        list(enumerate([*matrix.tolist(), *masked_matrix.tolist()])),
        "place int, features array<float>",
    )
    scores_df = ModelStore(spark, models).load_scorer().score_encoded(combined_df)
    base_probs, masked_probs = (
        np.array(collect_tuples(scores_df, "place", *PROBABILITIES))[:, 1:]
        @ [0.4, 0.3, 0.3]
    ).reshape(2, -1)
    assert overall.loc[top_feature, ["importance", "rank"]].tolist() == pytest.approx(
        [np.abs(base_probs - masked_probs).mean(), 1]
    )


def test_unseen_pairs_meet_auc_threshold_and_are_reported_per_fold(spark, sample, out):
    scores = training.validate_on_unseen_pairs(
        sample, out, replace(FOLD_BOOSTING_SETTINGS, trees=15)
    ).toPandas()
    assert (
        scores.fold == scores.row_id.map(lambda row_id: int(row_id[:2], 16) % 5)
    ).all()
    assert auc(scores.label, scores.probability) >= 0.75
    assert [
        fold["fold"] for fold in read_report(spark, f"{out}/reports/holdout")["folds"]
    ] == list(range(5))


def test_out_of_fold_scores_have_no_label_leakage(spark):
    def score_first_fold(label_expr: str) -> list[tuple]:
        examples_df = make_separable_examples(spark, label_expr).withColumn(
            "row_id", expr("concat('0', example_no % 2)")
        )
        return collect_tuples(
            out_of_fold_scores(examples_df, BoostingSettings(2, 2)).where("fold = 0"),
            "example_no",
            "probability",
        )

    assert score_first_fold("int(id % 7 > 3)") == score_first_fold(
        "int((id % 7 > 3) = (id % 2 = 1))"
    )


def test_quick_sample_runs_all_stages_with_separate_models(inputs, data_dir, out):
    release_df = training.quick_sample(
        inputs, f"{out}/models", out, options=MINIMAL_TRAINING_OPTIONS
    )
    sampled_rows = [
        row
        for row in sql_rows(data_dir, features_sql.SAMPLE_WITH_EVIDENCE)
        if row["source"] == "ml_examples"
    ]
    literature_by_row_id = {
        row["row_id"]: row for row in sql_rows(data_dir, release_sql.PAIR_LITERATURE)
    }
    expected = [
        {
            "row_id": row_id,
            "pmids": "-",
            "best_pmid": "",
            "n_examples": count,
            **literature_by_row_id.get(row_id, {}),
        }
        for row_id, count in pd.DataFrame(sampled_rows).row_id.value_counts().items()
    ]
    columns = ("row_id", "n_examples", "pmids", "best_pmid")
    assert_same_rows(rows(release_df.select(*columns)), only(expected, columns))
    assert [path.name for path in Path(out, "models").iterdir()] == ["quick_sample"]
    assert all(release_df.select(name).distinct().count() > 1 for name in PROBABILITIES)


@pytest.mark.parametrize("settings", [TREE_A, TREE_B], ids=["a", "b"])
def test_trees_fit_sixteen_row_dataset(spark, settings):
    train_df = spark.range(16).selectExpr(
        "int(id % 2) AS label", "array(float(id % 2), float(id % 3)) AS features"
    )
    scored_df = fit_boosted_trees(
        train_df, replace(settings, trees=5)
    ).with_probability(train_df, "probability")
    assert all(
        abs(label - probability) < 0.2
        for label, probability in collect_tuples(scored_df, "label", "probability")
    )


def test_training_handles_single_class_validation_set(spark):
    data = TrainingSet.of(make_separable_examples(spark, "int(id % 5 > 2)"), 3)
    assert fit_trees(data, replace(TREE_B, trees=3)).n_trees == 3
    _, curve = fit_network(data, NetworkSettings(patience=1))
    assert [(epoch["auc"], epoch["is_best"]) for epoch in curve] == [
        (None, False),
        (None, True),
    ]


def test_trees_learn_rare_predictive_binary_feature(spark):
    examples_df = spark.range(4000).selectExpr(
        "int(id % 100 = 0) AS label", "array(float(id % 100 != 0)) AS features"
    )
    scored_df = fit_boosted_trees(
        examples_df, replace(TREE_A, trees=3)
    ).with_probability(examples_df, "probability")
    (_, majority_prob), (_, minority_prob) = collect_tuples(
        scored_df.select("label", "probability").distinct()
    )
    assert majority_prob < 0.2 and minority_prob > 0.8


def test_stage_aucs_match_truncated_models_and_best_stage_is_selected(
    spark, split_sample
):
    data = TrainingSet.of(split_sample, len(features_sql.FIELDS))
    high_lr_settings = replace(TREE_B, trees=7, learning_rate=0.9)
    full_model = fit_boosted_trees(data.train, high_lr_settings)
    stages = [
        full_model.first(n_trees).with_probability(data.validation, "score").toPandas()
        for n_trees in range(1, 8)
    ]
    aucs = [auc(stage.label, stage.score) for stage in stages]
    assert (
        full_model.stage_aucs(data.validation) == pytest.approx(aucs)
        and len(set(aucs)) == 7
    )
    assert fit_trees(data, high_lr_settings).n_trees == np.argmax(aucs) + 1 < 7


def test_scoring_query_uses_models_from_training_queries(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        training,
        "fit_trees",
        lambda data, settings: fit_trees(data, replace(settings, trees=3)),
    )
    results_by_model = {
        "tree_a": queries.train_tree_model_a(spark, data_dir),
        "tree_b": queries.train_tree_model_b(spark, data_dir),
        "net": queries.train_network_model(spark, data_dir),
    }
    scores_df = queries.score_examples(spark, data_dir)
    for name, result_df in results_by_model.items():
        assert result_df.count() == len(
            sql_rows(data_dir, features_sql.LABELLED_EXAMPLES)
        )
        predictions = collect_tuples(
            result_df, "example_no", "probability", "predicted"
        )
        assert set(predictions) <= set(
            collect_tuples(scores_df, "example_no", f"p_{name}", f"y_{name}")
        )
    assert queries.network_training_curve(spark, data_dir).where("is_best").count() == 1


def test_training_requires_both_classes(spark):
    with pytest.raises(InvalidInputError, match="both classes"):
        TrainingSet.of(make_separable_examples(spark, "1"), 3)


def test_network_is_deterministic_across_partitioning_parallelism_and_arrow_batch_size(
    spark, configure, monkeypatch
):
    def fit(num_partitions: int, parallelism: int, arrow_batch_size: int) -> Network:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        configure(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(arrow_batch_size)}
        )
        data = TrainingSet.of(
            make_separable_examples(spark, size=52_000).repartition(num_partitions), 3
        )
        assert data.n_train > 40_000
        return fit_network(data, NetworkSettings(max_epochs=2, steps_per_average=50))[0]

    assert np.array_equal(fit(1, 2, 777).weights, fit(5, 16, 10_000).weights)


def test_network_meets_auc_threshold_with_many_shards(split_sample, monkeypatch):
    monkeypatch.setattr(training_set, "MIN_SHARD_ROWS", 150)
    data = TrainingSet.of(split_sample, len(features_sql.FIELDS))
    assert data.rows.rdd.getNumPartitions() > training_set.FAN_IN
    _, curve = fit_network(data, NetworkSettings(max_epochs=8))
    assert max(epoch["auc"] for epoch in curve) >= 0.7


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network([3, 4, 2, 1], np.zeros(3), np.ones(3), rng.normal(size=29))
    inputs = rng.normal(size=(16, 3))
    labels = rng.integers(0, 2, 16)

    def loss(weights: np.ndarray) -> float:
        return -np.log(
            np.abs(1 - labels - replace(network, weights=weights).probabilities(inputs))
        ).mean()

    numerical_gradient = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-3
        for step in 1e-3 * np.eye(29)
    ]
    assert np.allclose(
        loss_gradient(network, network.scaled(inputs), labels, (0, 0), rng),
        numerical_gradient,
        atol=1e-3,
    )


def test_scoring_rejects_models_trained_on_stale_feature_schema(
    sample, models, fitted, out
):
    models_copy = shutil.copytree(models, f"{out}/models")
    save_feature_schema(sample, models_copy, exclude=["pmid_n"])
    with pytest.raises(InvalidInputError, match="another feature schema"):
        training.score_examples(sample, models_copy, out)


def test_scoring_error_lists_all_missing_artefacts(sample, out):
    with pytest.raises(
        MissingInputError, match="tree_a, tree_b, net, entity_lookup, feature_schema"
    ):
        training.score_examples(sample, f"{out}/models", out)
