"""Queries that build the payload, release and exports from scores and evidence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helixrisk.functions.dates import utc_midnight
from helixrisk.functions.text import clean
from helixrisk.operators.ensemble import (
    DECISION_COLUMNS,
    SCORE_COLUMNS,
    valid_predictions,
)
from helixrisk.operators.exports import build_request_status
from helixrisk.operators.literature import LITERATURE_COLUMNS
from helixrisk.operators.payload import CORE_COLUMNS, PAIR_KEY, merge_with_evidence
from helixrisk.plans import exports, merges, prepared, release
from helixrisk.queries.workspace import create_run
from helixrisk.sources.published import publish
from helixrisk.sources.tables import Inputs

# Scores on or after this date (UTC) form the incremental batch.
RESCORING_DAY = date(2025, 3, 1)


def evidence_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each valid evidence row's gene, drug and stable pair ID, and report the source column of each name."""
    resolved_df = release.publish_evidence(*create_run(spark, data_dir))
    return resolved_df.select("evidence_no", *PAIR_KEY, "gene_source", "drug_source")


def ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid input scores with the weighted ensemble prediction and majority vote."""
    return release.publish_ensemble(*create_run(spark, data_dir)).select(
        "prediction_no", *PAIR_KEY, *SCORE_COLUMNS
    )


def finalize_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pair's highest-scoring prediction to its first curated evidence row."""
    return release.finalize(*create_run(spark, data_dir)).select(*CORE_COLUMNS)


def attach_literature_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload row's PMIDs and the PMID, title and year of its strongest evidence."""
    inputs, output_dir = create_run(spark, data_dir)
    return release.add_literature(prepared.payload(inputs), inputs, output_dir).select(
        *PAIR_KEY, *LITERATURE_COLUMNS
    )


def summarize_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a five-sentence plain-language summary for each payload row."""
    inputs, output_dir = create_run(spark, data_dir)
    return release.add_summaries(
        prepared.load_cited_payload(inputs), output_dir
    ).select(*PAIR_KEY, "summary")


def release_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, verify and publish the release from input scores and curated evidence."""
    return release.release_scores(*create_run(spark, data_dir)).select(
        "row_id",
        "prediction_no",
        "gene",
        "drug_name",
        *DECISION_COLUMNS,
        *LITERATURE_COLUMNS,
        "summary",
        "evidence_support",
    )


def pair_outer_merge(
    spark: SparkSession, data_dir: str, how: str = "outer"
) -> DataFrame:
    """Join predictions to curated evidence, by default keeping unmatched rows from both sides to show coverage gaps."""
    inputs = Inputs(spark, data_dir)
    predictions_df = prepared.load_predictions(inputs).select(
        *PAIR_KEY, "prediction_no", "weighted_prob"
    )
    evidence_df = prepared.evidence(inputs).select(
        *PAIR_KEY, "evidence_no", clean("significance").alias("significance")
    )
    merged_df = merge_with_evidence(predictions_df, evidence_df, how)
    return merged_df.select(
        *PAIR_KEY,
        "side",
        "prediction_no",
        "weighted_prob",
        "evidence_no",
        "significance",
    )


def payload_rescoring_merge(
    spark: SparkSession, data_dir: str, since: date = RESCORING_DAY
) -> DataFrame:
    """Upsert scores from ``since`` onward into a payload built from earlier ones, reporting each pair's merge action."""
    inputs, output_dir = create_run(spark, data_dir)
    scores_df = inputs.read("scored_predictions")
    evidence_df = prepared.evidence(inputs)
    before_cutoff = col("scored_at") < utc_midnight(since)
    publish(
        release.build_unsummarised_payload(
            valid_predictions(scores_df.filter(before_cutoff)), evidence_df
        ),
        f"{output_dir}/{release.PAYLOAD}",
    )
    return merges.merge_delivery(
        scores_df.filter(~before_cutoff), evidence_df, output_dir
    ).select(
        *PAIR_KEY,
        "prediction_no",
        "weighted_prob",
        "weighted_pred",
        "evidence_no",
        "action",
        "previous_prob",
    )


def export_gene_toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each requested gene's toxic interactions, ranked by descending probability."""
    inputs, output_dir = create_run(spark, data_dir)
    return exports.export_toxic(prepared.release(inputs), inputs, output_dir)


def export_gene_drug_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full evidence, scores and citations for each requested gene-drug pair."""
    inputs, output_dir = create_run(spark, data_dir)
    return exports.export_details(prepared.release(inputs), inputs, output_dir)


def export_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, row count and file name of each export request."""
    inputs = Inputs(spark, data_dir)
    return build_request_status(
        inputs.read("export_requests"), prepared.best_predictions(inputs)
    )
