"""Incremental merges into stored tables. Each publishes a new version, so a failure never leaves a partial update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, struct

from helixrisk.operators.ensemble import (
    DEFAULT_WEIGHTS,
    Weights,
    invalid_predictions,
    valid_predictions,
)
from helixrisk.operators.evidence import (
    evidence_score,
    evidence_title,
    resolve_evidence,
    unresolved_evidence,
)
from helixrisk.operators.frames import first_that_holds
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.payload import upsert_predictions
from helixrisk.operators.ranking import first_per_key
from helixrisk.plans import prepared
from helixrisk.plans.quarantine import run_with_quarantine
from helixrisk.plans.release import PAYLOAD
from helixrisk.sources.landed import (
    EVIDENCE_FILES,
    build_file_metadata,
    find_resent_files,
)
from helixrisk.sources.published import (
    current_version,
    new_version,
    publish,
    read_published,
    require_current_version,
)
from helixrisk.sources.tables import Inputs
from helixrisk.staging import staged, run_concurrently

PAIR_EVIDENCE_TABLE = "pair_evidence"
_BEST_COLUMNS = ("best_score", "best_title", "best_file_id")
_LEDGER_SCHEMA = "file_id bigint, n_rows bigint, reason string"


def merge_delivery(
    raw_scores: DataFrame,
    evidence: DataFrame,
    out: str,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Upsert a batch of raw scores into the payload under ``out``, recording the merge action on each row."""
    spark = raw_scores.sparkSession
    stored = read_published(spark, f"{out}/{PAYLOAD}")
    merged, _ = run_concurrently(
        spark,
        lambda: publish(
            upsert_predictions(
                stored, valid_predictions(raw_scores, weights), evidence
            ),
            f"{out}/{PAYLOAD}",
        ),
        lambda: publish(
            invalid_predictions(raw_scores), f"{out}/quarantine/score_delivery"
        ),
    )
    return merged


def merge_scores(
    inputs: Inputs, out: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Merge a new batch of scores into the stored payload without rebuilding it."""
    return merge_delivery(
        inputs.read("scored_predictions"), prepared.evidence(inputs), out, weights
    )


def _aggregate_pair_evidence(
    records: DataFrame, tie_breakers: list[str], file_id: Column
) -> DataFrame:
    counts = records.groupBy("row_id").agg(count("*").alias("n_rows"))
    best = first_per_key(
        records.withColumn("best_score", evidence_score()),
        ["row_id"],
        [desc("best_score"), *tie_breakers],
    )
    return best.join(counts, "row_id").select(
        "row_id",
        "n_rows",
        "best_score",
        evidence_title().alias("best_title"),
        file_id.alias("best_file_id"),
    )


def _merge_pair_evidence(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum each pair's row counts, and replace its best evidence only if the incoming score is strictly higher."""

    def pack_as_struct(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.select("row_id", struct("n_rows", *_BEST_COLUMNS).alias(name))

    has_higher_score = "new.best_score > old.best_score"
    action = first_that_holds(
        {
            "inserted": "old IS NULL",
            "unchanged": "new IS NULL",
            "replaced": has_higher_score,
        },
        "extended",
    )
    return (
        pack_as_struct(stored, "old")
        .join(pack_as_struct(incoming, "new"), "row_id", "full")
        .withColumn("action", action)
        .selectExpr(
            "row_id",
            "coalesce(old.n_rows, 0) + coalesce(new.n_rows, 0) AS n_rows",
            *(
                f"if(old IS NULL OR {has_higher_score}, new.{name}, old.{name}) AS {name}"
                for name in _BEST_COLUMNS
            ),
            "action",
        )
    )


def _seed_pair_evidence(inputs: Inputs, out: str) -> None:
    """Write the initial version from the curated evidence, with an empty ledger of processed files."""
    pairs = _aggregate_pair_evidence(
        prepared.evidence(inputs), ["evidence_no"], lit(None).cast("bigint")
    )
    ledger = inputs.spark.range(0).selectExpr("id AS file_id")
    with new_version(inputs.spark, f"{out}/{PAIR_EVIDENCE_TABLE}") as version_path:
        run_with_quarantine(
            inputs,
            out,
            ["evidence"],
            lambda: pairs.write.parquet(f"{version_path}/pairs"),
        )
        ledger.write.parquet(f"{version_path}/files")


def merge_evidence_files(inputs: Inputs, out: str) -> DataFrame:
    """Merge each landed evidence file exactly once into the stored table of highest-scoring evidence per pair.

    A version contains the ``pairs``, the ledger of all processed ``files``, and this merge's rejected files and
    unresolved records. They are committed atomically, so a restart cannot double-count a file.
    """
    spark = inputs.spark
    table = f"{out}/{PAIR_EVIDENCE_TABLE}"
    landed = inputs.read("landed_files")
    seed_tasks = (
        []
        if current_version(spark, table)
        else [lambda: _seed_pair_evidence(inputs, out)]
    )
    duplicates = run_concurrently(
        spark, lambda: find_resent_files(build_file_metadata(landed)), *seed_tasks
    )[0]

    previous_path = require_current_version(spark, table)
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(f"{previous_path}/files")
    # Also skip a late-arriving original whose duplicate has already been merged.
    late_originals = duplicates.join(ledger, "file_id", "left_semi").select("resend_of")
    skipped_ids = (
        ledger.select("file_id")
        .union(duplicates.select("file_id"))
        .union(late_originals)
    )
    parsed = staged(
        EVIDENCE_FILES.unpack(landed.join(skipped_ids, "file_id", "left_anti"))
    )
    records = EVIDENCE_FILES.rows(parsed)
    receipts = EVIDENCE_FILES.receipts(parsed)
    timestamped = skew_safe_join(
        resolve_evidence(records), landed.select("file_id", "landed_at"), ["file_id"]
    )
    incoming = _aggregate_pair_evidence(
        timestamped, ["landed_at", "file_id", "record_no"], col("file_id")
    )
    outputs = {
        "pairs": _merge_pair_evidence(
            spark.read.parquet(f"{previous_path}/pairs"), incoming
        ),
        "files": ledger.unionByName(receipts),
        "quarantined_files": receipts.dropna(subset=["reason"]),
        "quarantined_records": unresolved_evidence(records),
    }
    with new_version(spark, table) as version_path:
        run_concurrently(
            spark,
            *(
                lambda name=name: outputs[name].write.parquet(f"{version_path}/{name}")
                for name in outputs
            ),
        )
    return spark.read.schema(outputs["pairs"].schema).parquet(f"{version_path}/pairs")
