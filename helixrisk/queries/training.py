"""Model training and inference queries.

Training queries always refit and save to one model folder per application and data folder. Inference queries load the
saved models from that folder, first training any that are missing or older than the data.
"""

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helixrisk.models.folder import ModelStore
from helixrisk.models.network import CURVE_SCHEMA
from helixrisk.operators.ensemble import PROBABILITIES, VOTES, decision
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.plans import analysis, prepared, training
from helixrisk.queries.workspace import create_run
from helixrisk.sources.tables import Inputs
from helixrisk.staging import shared_folder, run_concurrently

# A model folder supports only one writer at a time, but queries may be started from multiple threads.
_TRAINING = Lock()


def _model_folder(inputs: Inputs) -> str:
    return f"{shared_folder(inputs.spark)}/models-{inputs.stamp('ml_examples', *prepared.get_lookup_table_names(inputs))}"


def _train_and_score(inputs: Inputs, name: str) -> DataFrame:
    with _TRAINING:
        scored_df = training.train_models(inputs, _model_folder(inputs), [name])
    probability = col("score").alias("probability")
    predicted = decision("score").alias("predicted")
    return scored_df.select("example_no", "label", "split", probability, predicted)


def _ensure_saved_models(inputs: Inputs) -> str:
    model_dir = _model_folder(inputs)
    with _TRAINING:
        training.ensure_models(inputs, model_dir)
    return model_dir


def _run_with_saved_models(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, str, str]:
    inputs, output_dir = create_run(spark, data_dir)
    return inputs, _ensure_saved_models(inputs), output_dir


def train_tree_model_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the first boosted-tree classifier, and score every labelled example."""
    return _train_and_score(Inputs(spark, data_dir), "tree_a")


def train_tree_model_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deeper boosted-tree classifier, save its best iteration, and score every labelled example."""
    return _train_and_score(Inputs(spark, data_dir), "tree_b")


def train_network_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural network with early stopping, save its best epoch, and score every labelled example."""
    return _train_and_score(Inputs(spark, data_dir), "net")


def network_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural network and return its per-epoch loss and validation metrics, marking the saved epoch."""
    inputs = Inputs(spark, data_dir)
    _train_and_score(inputs, "net")
    return spark.createDataFrame(
        ModelStore(spark, _model_folder(inputs)).load_card("net")["curve"], CURVE_SCHEMA
    )


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probabilities and votes of the three saved models for every feature row."""
    scored_df = training.score_examples(*_run_with_saved_models(spark, data_dir))
    return scored_df.select("example_no", *PAIR_KEY, *PROBABILITIES, *VOTES)


def vcf_analysis_live_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings for every genome, scored with the saved models at analysis time."""
    inputs, output_dir = create_run(spark, data_dir)
    model_dir, profiles = run_concurrently(
        spark,
        partial(_ensure_saved_models, inputs),
        partial(analysis.profile_genomes, inputs),
    )
    return analysis.analyse_profiles_live(
        profiles, inputs, model_dir, output_dir
    ).select(
        "upload_id",
        *PAIR_KEY,
        "variant_hit",
        "example_no",
        *PROBABILITIES,
        "weighted_prob",
        "weighted_pred",
        "summary",
    )


def ensemble_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for the saved ensemble's toxicity predictions, overall and per pair."""
    return training.explain_ensemble(*_run_with_saved_models(spark, data_dir))


def release_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a release from raw features and evidence, using three newly trained models."""
    inputs, output_dir = create_run(spark, data_dir)
    return training.release_training(inputs, f"{output_dir}/models", output_dir).select(
        *PAIR_KEY,
        col("prediction_no").alias("example_no"),
        *PROBABILITIES,
        "weighted_prob",
        "weighted_pred",
        "evidence_no",
        "pmids",
        "best_pmid",
        "summary",
    )


def quick_sample_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test every stage on the first twenty examples and their evidence, and return the resulting release."""
    inputs, output_dir = create_run(spark, data_dir)
    return training.quick_sample(inputs, f"{output_dir}/models", output_dir).select(
        *PAIR_KEY,
        "n_examples",
        "pmids",
        "best_pmid",
        "weighted_prob",
        "weighted_pred",
        "summary",
    )


def pair_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled example using tree models trained with its pair held out."""
    return training.validate_on_unseen_pairs(*create_run(spark, data_dir))
