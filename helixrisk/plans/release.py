"""Build and publish a release from input scores, either stage by stage or in one restartable run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from helixrisk.errors import VerificationError
from helixrisk.operators.ensemble import DEFAULT_WEIGHTS, Weights
from helixrisk.operators.evidence import resolve_evidence, with_name_sources
from helixrisk.operators.frames import with_text_columns
from helixrisk.operators.literature import attach_literature
from helixrisk.operators.payload import build_payload, summarise
from helixrisk.operators.verification import compute_verdicts, find_violations
from helixrisk.plans import prepared
from helixrisk.plans.quarantine import RELEASE_INPUTS, quarantine, run_with_quarantine
from helixrisk.sources.published import (
    current_version,
    publish,
    publish_once,
    publish_report,
    read_report,
    require_current_version,
)
from helixrisk.sources.tables import Inputs
from helixrisk.staging import run_concurrently

PAYLOAD = "payload"
WITH_LITERATURE = "payload_with_literature"
SUMMARISED = "payload_summarised"


def publish_evidence(inputs: Inputs, out: str) -> DataFrame:
    """Resolve each evidence row's gene, drug and pair id, and publish the rows with all their columns."""
    resolved = resolve_evidence(with_name_sources(inputs.read("evidence")))
    return run_with_quarantine(
        inputs, out, ["evidence"], lambda: publish(resolved, f"{out}/resolved_evidence")
    )


def publish_ensemble(
    inputs: Inputs, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Validate the input scores and publish them with the weighted decision and the majority vote."""
    predictions = prepared.load_predictions(inputs, weights)
    return run_with_quarantine(
        inputs,
        out,
        ["scored_predictions"],
        lambda: publish(predictions, f"{out}/ensemble"),
    )


def build_unsummarised_payload(
    predictions: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Build the payload in its stored schema, with an empty ``summary`` column that a later stage populates."""
    return build_payload(predictions, evidence).withColumn("summary", lit(""))


def finalize(inputs: Inputs, out: str, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Publish each pair's highest-scoring prediction joined to its first evidence row, and report the row counts."""
    rows = build_unsummarised_payload(
        prepared.load_predictions(inputs, weights), prepared.evidence(inputs)
    )

    def count_valid() -> int:
        return (
            inputs.read("scored_predictions").count()
            - quarantine(inputs, out, "scored_predictions").count()
        )

    payload, valid_count, _ = run_concurrently(
        inputs.spark,
        lambda: publish(rows, f"{out}/{PAYLOAD}"),
        count_valid,
        lambda: quarantine(inputs, out, "evidence"),
    )
    publish_report(
        inputs.spark,
        f"{out}/reports/finalize",
        {"valid_predictions": valid_count, "pairs": payload.count()},
    )
    return payload


def add_literature(payload: DataFrame, inputs: Inputs, out: str) -> DataFrame:
    """Publish a payload with each pair's literature ids and the id, title and year of its highest-scoring evidence."""
    return publish(
        attach_literature(payload, prepared.evidence(inputs)),
        f"{out}/{WITH_LITERATURE}",
    )


def add_summaries(payload: DataFrame, out: str) -> DataFrame:
    """Publish a payload with a plain-language summary for each row, overwriting any existing summary."""
    return publish(summarise(payload), f"{out}/{SUMMARISED}")


def publish_verification(
    payload: DataFrame, out: str, key: str = "row_id", stamp: str | None = None
) -> DataFrame:
    """Publish a summarised payload's violations and a pass/fail result per rule; return the violations."""
    spark = payload.sparkSession
    normalised = with_text_columns(payload, ["summary"])
    violations, rule_results = run_concurrently(
        spark,
        lambda: publish(find_violations(normalised, key), f"{out}/violations"),
        lambda: compute_verdicts(normalised, key).collect(),
    )
    report = {
        "passed": all(rule.passed for rule in rule_results),
        "rules": [rule.asDict() for rule in rule_results],
    }
    publish_report(spark, f"{out}/reports/verification", report, stamp)
    return violations


def require_verified(spark: SparkSession, out: str) -> None:
    """Raise ``VerificationError`` unless the latest verification under ``out`` passed."""
    report = read_report(spark, f"{out}/reports/verification")
    if not report["passed"]:
        counts = ", ".join(
            f"{rule['rule']}: {rule['n_violations']}"
            for rule in report["rules"]
            if not rule["passed"]
        )
        raise VerificationError(f"Verification failed ({counts}); see {out}/violations")


def verify(payload: DataFrame, out: str, key: str = "row_id") -> DataFrame:
    """Check that every row has its names and a summary that mentions them; publish all violations before failing."""
    violations = publish_verification(payload, out, key)
    require_verified(payload.sparkSession, out)
    return violations


def run_citation_stage(
    predictions: DataFrame, evidence: DataFrame, out: str, stamp: str
) -> DataFrame:
    """Build the payload and attach literature, skipping stages already published with ``stamp``."""
    spark = evidence.sparkSession
    payload = publish_once(
        spark,
        f"{out}/{PAYLOAD}",
        stamp,
        lambda: build_unsummarised_payload(predictions, evidence),
    )
    return publish_once(
        spark,
        f"{out}/{WITH_LITERATURE}",
        stamp,
        lambda: attach_literature(payload, evidence),
    )


def run_release_stages(
    predictions: DataFrame, evidence: DataFrame, out: str, stamp: str
) -> DataFrame:
    """Run all stages from valid predictions and resolved evidence to the published release."""
    return publish_release(
        run_citation_stage(predictions, evidence, out, stamp), out, stamp
    )


def publish_release(cited_payload: DataFrame, out: str, stamp: str) -> DataFrame:
    """Summarise, verify and publish the payload, skipping stages already published with ``stamp``.

    The release itself is a manifest, written last, that records the summarised version and its verification result.
    """
    spark = cited_payload.sparkSession
    summarised = publish_once(
        spark, f"{out}/{SUMMARISED}", stamp, lambda: summarise(cited_payload)
    )
    if not current_version(spark, f"{out}/reports/verification", stamp):
        publish_verification(summarised, out, stamp=stamp)
    if not current_version(spark, f"{out}/release", stamp):
        version = require_current_version(spark, f"{out}/{SUMMARISED}").rpartition("/")[
            2
        ]
        passed = read_report(spark, f"{out}/reports/verification")["passed"]
        rows_path = f"{SUMMARISED}/{version}"
        publish_report(
            spark,
            f"{out}/release",
            {"rows": rows_path, "verified": passed},
            stamp,
            needs=[f"../{rows_path}"],
        )
    return read_release(spark, out)


def read_release(spark: SparkSession, out: str) -> DataFrame:
    """Read the latest committed release under ``out``, ignoring partial output from any later run."""
    return spark.read.parquet(f"{out}/{read_report(spark, f'{out}/release')['rows']}")


def release_scores(
    inputs: Inputs, out: str, weights: Weights = DEFAULT_WEIGHTS, strict: bool = False
) -> DataFrame:
    """Build the verified release from input scores and curated evidence; a rerun resumes an interrupted run.

    The verification result is always recorded; with ``strict``, a failed verification also fails the run.
    """
    predictions = prepared.load_predictions(inputs, weights)
    evidence = prepared.evidence(inputs)
    stamp = inputs.stamp(*RELEASE_INPUTS, weights=weights)
    release = run_with_quarantine(
        inputs,
        out,
        RELEASE_INPUTS,
        lambda: run_release_stages(predictions, evidence, out, stamp),
        stamp,
    )
    if strict:
        require_verified(inputs.spark, out)
    return release
