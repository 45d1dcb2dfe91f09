"""Training and scoring jobs for the three classifiers, and the end-to-end pipeline from raw features to a release."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from helixrisk.models import diagnostics
from helixrisk.models.boosting import num_tasks_per_pass
from helixrisk.models.folder import LOOKUP, ModelStore, Scorer
from helixrisk.models.network import NetworkSettings, fit_network
from helixrisk.models.training_set import TrainingSet
from helixrisk.models.trees import TREE_A, TREE_B, BoostingSettings, fit_trees
from helixrisk.operators.ensemble import (
    DEFAULT_WEIGHTS,
    MODELS,
    PROBABILITIES,
    VOTES,
    Weights,
    with_ensemble,
)
from helixrisk.operators.examples import (
    LABEL_COLUMNS,
    VALIDATION,
    VALIDATION_FRACTION,
    filter_labelled_examples,
    stratified_split,
    unlabelled_examples,
    with_label,
)
from helixrisk.operators.features import FeatureSchema, encode, infer_schema
from helixrisk.operators.frames import with_text_columns
from helixrisk.operators.metrics import METRIC_COLUMNS, binary_metrics
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.plans import prepared
from helixrisk.plans.features import cut_sample
from helixrisk.plans.quarantine import quarantine, run_with_quarantine
from helixrisk.plans.release import require_verified, run_release_stages
from helixrisk.sources.published import (
    publish,
    publish_once,
    publish_report,
    read_published,
)
from helixrisk.sources.tables import Inputs
from helixrisk.staging import staged, run_concurrently

SCORED = "scored_examples"


@dataclass(frozen=True)
class TrainingOptions:
    """Data and model settings. ``exclude`` and ``with_row_id`` only apply when the feature schema is created."""

    validation_share: float = VALIDATION_FRACTION
    exclude: Sequence[str] = ()
    with_row_id: bool = False
    tree_a: BoostingSettings = TREE_A
    tree_b: BoostingSettings = TREE_B
    net: NetworkSettings = field(default_factory=NetworkSettings)


DEFAULT_OPTIONS = TrainingOptions()


def _training_fingerprint(inputs: Inputs, options: TrainingOptions) -> str:
    return inputs.stamp(
        "ml_examples", *prepared.get_lookup_table_names(inputs), options=options
    )


def _prepare_training_set(
    inputs: Inputs, store: ModelStore, options: TrainingOptions
) -> tuple[TrainingSet, FeatureSchema]:
    """Save the lookup, load or infer the schema, quarantine invalid rows, and encode and split the rest."""
    # Rebuilding the lookup from newer evidence would shift the codes, so reuse a saved one unless code tables are given.
    reuse_saved_lookup = store.has(LOOKUP) and prepared.get_lookup_table_names(
        inputs
    ) == ["evidence"]
    lookup = store.load_lookup() if reuse_saved_lookup else prepared.lookup(inputs)
    examples = prepared.load_examples(inputs, lookup)

    def build_training_set() -> tuple[TrainingSet, FeatureSchema]:
        schema = store.load_schema(
            partial(infer_schema, examples, options.exclude, options.with_row_id)
        )
        # Materialise to avoid parsing every feature twice: the split scans its input once more to compute its ranges.
        encoded = staged(
            filter_labelled_examples(encode(examples, schema)).select(
                "example_no", "label", "features"
            )
        )
        return (
            TrainingSet.of(
                stratified_split(encoded, options.validation_share), len(schema.fields)
            ),
            schema,
        )

    return run_concurrently(
        inputs.spark,
        build_training_set,
        lambda: store.save_lookup(lookup),
        lambda: quarantine(inputs, store.path, "ml_examples", codes=lookup),
        lambda: publish(
            unlabelled_examples(examples),
            f"{store.path}/quarantine/unlabelled_examples",
        ),
    )[0]


def _allocate_tree_cores(n_train: int, total_cores: int, names: Sequence[str]) -> int:
    """Return the number of cores to reserve for the tree models, so their short passes don't wait on network epochs.

    None are reserved when a pass already saturates the cluster, since it would not benefit.
    """
    return (
        total_cores // 3
        if set(names) - {"net"}
        and num_tasks_per_pass(n_train, total_cores) < total_cores
        else 0
    )


def train_models(
    inputs: Inputs,
    models: str,
    names: Sequence[str] = MODELS,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train classifiers concurrently, report their validation metrics and save them with their scoring artifacts.

    Returns each model's probability for every training and validation example.
    """
    spark = inputs.spark
    store = ModelStore(inputs.spark, models)
    fingerprint = _training_fingerprint(inputs, options)
    training_set, schema = _prepare_training_set(inputs, store, options)
    reserved_cores = _allocate_tree_cores(
        training_set.n_train, spark.sparkContext.defaultParallelism, names
    )

    def train(name: str) -> DataFrame:
        if name == "net":
            classifier, learning_curve = fit_network(
                training_set, options.net, reserved_cores
            )
            details = {"curve": learning_curve}
        else:
            classifier = fit_trees(training_set, getattr(options, name))
            details = {"n_trees": classifier.n_trees}
        examples = training_set.rows.withColumn("model", lit(name))
        scored = staged(classifier.with_probability(examples, "score").drop("features"))
        metrics = (
            binary_metrics(scored.filter(col("split") == VALIDATION), ["model"])
            .select(*METRIC_COLUMNS)
            .first()
        )
        validation = metrics.asDict() if metrics else dict.fromkeys(METRIC_COLUMNS)
        publish_report(spark, f"{models}/reports/{name}", validation)
        store.save_classifier(
            name, classifier, schema, {"validation": validation, **details}, fingerprint
        )
        return scored

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(train, name) for name in names)),
    )


def ensure_models(
    inputs: Inputs, models: str, options: TrainingOptions = DEFAULT_OPTIONS
) -> None:
    """Train any classifiers that are missing from the model store or stale for these inputs and options."""
    store = ModelStore(inputs.spark, models)
    fingerprint = _training_fingerprint(inputs, options)
    missing = [
        name
        for name in MODELS
        if not (store.has(name, fingerprint) and store.fits_schema(name))
    ]
    if missing:
        train_models(inputs, models, missing, options)


def scored_rows(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Score valid examples and return them in the predictions schema, using ``example_no`` as ``prediction_no``."""
    has_label = set(LABEL_COLUMNS) & set(examples.columns)
    labelled = with_label(
        examples if has_label else with_text_columns(examples, ["label"])
    )
    encoded = encode(labelled, scorer.schema).select(
        "example_no", *PAIR_KEY, "label", "features"
    )
    return scorer.score_encoded(encoded).select(
        "example_no",
        *PAIR_KEY,
        *PROBABILITIES,
        *VOTES,
        col("label").alias("true_label"),
        col("example_no").alias("prediction_no"),
    )


def score_examples(inputs: Inputs, models: str, out: str) -> DataFrame:
    """Score every feature row with the three saved models, using the saved lookup and feature schema."""
    scorer = ModelStore(inputs.spark, models).load_scorer()
    scored = scored_rows(prepared.load_examples(inputs, scorer.lookup), scorer)
    return run_with_quarantine(
        inputs,
        out,
        ["ml_examples"],
        lambda: publish(scored, f"{out}/{SCORED}"),
        codes=scorer.lookup,
    )


def release_training(
    inputs: Inputs,
    models: str,
    out: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    weights: Weights = DEFAULT_WEIGHTS,
    strict: bool = False,
) -> DataFrame:
    """Train, score, ensemble, attach literature, summarise, verify and publish; a rerun skips completed stages.

    The verification result is always recorded; with ``strict``, a failed verification also fails the run.
    """
    spark = inputs.spark
    store = ModelStore(inputs.spark, models)
    evidence = prepared.evidence(inputs)
    ensure_models(inputs, models, options)
    scoring_fingerprint = inputs.stamp("ml_examples", models=store.versions())
    release_fingerprint = inputs.stamp(
        "evidence", trained=scoring_fingerprint, weights=weights
    )

    def score() -> DataFrame:
        scorer = store.load_scorer()
        return scored_rows(prepared.load_examples(inputs, scorer.lookup), scorer)

    def run_stages() -> DataFrame:
        scored = publish_once(spark, f"{out}/{SCORED}", scoring_fingerprint, score)
        return run_release_stages(
            with_ensemble(scored, weights), evidence, out, release_fingerprint
        )

    release = run_with_quarantine(
        inputs,
        out,
        ["evidence", "ml_examples"],
        run_stages,
        release_fingerprint,
        store.load_lookup(),
    )
    if strict:
        require_verified(spark, out)
    return release


def quick_sample(
    inputs: Inputs,
    models: str,
    out: str,
    size: int = 20,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Smoke-test every stage, including training, on the first examples and their evidence.

    Models and outputs are written to ``quick_sample`` subdirectories, separate from full runs. Any failure aborts the run.
    """
    models = f"{models}/quick_sample"
    out = f"{out}/quick_sample"
    cut_sample(inputs, f"{out}/sample", size)
    sample = inputs.replacing(
        ml_examples=f"{out}/sample/ml_examples", evidence=f"{out}/sample/evidence"
    )
    schema = infer_schema(
        prepared.load_examples(sample), options.exclude, options.with_row_id
    )
    ModelStore(inputs.spark, models).save_schema(schema)
    release = release_training(sample, models, out, options, strict=True)
    counts = (
        read_published(inputs.spark, f"{out}/{SCORED}")
        .groupBy("row_id")
        .agg(count("*").alias("n_examples"))
    )
    return release.join(counts, "row_id")


def validate_on_unseen_pairs(
    inputs: Inputs,
    out: str,
    settings: BoostingSettings = diagnostics.FOLD_BOOSTING_SETTINGS,
) -> DataFrame:
    """Cross-validate boosted trees on held-out gene-drug pairs and report AUC, accuracy and log loss per fold."""
    examples = prepared.load_examples(inputs)
    store = ModelStore(inputs.spark, f"{out}/holdout")
    store.save_schema(infer_schema(examples))
    schema = store.load_schema()
    scores = diagnostics.out_of_fold_scores(
        filter_labelled_examples(encode(examples, schema)), settings
    )
    published_scores = publish(scores, f"{out}/holdout/scores")
    fold_metrics = binary_metrics(
        published_scores.withColumnRenamed("probability", "score"), ["fold"]
    ).collect()
    publish_report(
        inputs.spark,
        f"{out}/reports/holdout",
        {"folds": [row.asDict() for row in sorted(fold_metrics)]},
    )
    return published_scores


def explain_ensemble(
    inputs: Inputs, models: str, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Publish the saved ensemble's feature importance, overall and per pair."""
    scorer = ModelStore(inputs.spark, models).load_scorer()
    importance = diagnostics.feature_importance(
        prepared.load_examples(inputs, scorer.lookup), scorer, weights
    )
    return publish(importance, f"{out}/feature_importance")
