"""Streaming jobs for curated evidence and literature service responses.

Ordering and tie-breaking use the rows' own sequence numbers and timestamps, never arrival order.
"""

from pyspark.sql.functions import count, min_by, struct

from helixrisk.operators.evidence import resolve_evidence, unresolved_evidence
from helixrisk.sources.literature_answers import (
    METADATA_COLUMNS,
    failed_responses,
    extract_response_items,
)
from helixrisk.sources.tables import Inputs
from helixrisk.streaming.pair_state import track_pair_updates
from helixrisk.streaming.running import (
    CATCH_UP_TRIGGER,
    StreamTrigger,
    StreamingJob,
    append_to_files,
    state_on_disk,
    upsert_changes,
)


def track_pair_literature(
    inputs: Inputs, out: str, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> StreamingJob:
    """Maintain each pair's ordered literature IDs and highest-scoring evidence from a stream of curated rows.

    Each micro-batch looks up only its own pairs in the state store and writes their updated rows without scanning the
    output table.
    """
    name = "pair_literature"
    evidence_stream = inputs.stream("evidence", pace.files_per_batch)
    with state_on_disk(inputs.spark):
        upsert_job = upsert_changes(
            track_pair_updates(resolve_evidence(evidence_stream)),
            out,
            name,
            ["row_id"],
            pace,
        )
    return upsert_job.alongside(
        append_to_files(
            unresolved_evidence(evidence_stream), out, f"quarantine/{name}", pace
        )
    )


def track_publication_metadata(
    inputs: Inputs, out: str, pace: StreamTrigger = CATCH_UP_TRIGGER
) -> StreamingJob:
    """Upsert publication metadata from a stream of service responses, keeping the earliest response per PMID."""
    responses_stream = inputs.stream("literature_responses", pace.files_per_batch)
    earliest_item = min_by(
        struct(*METADATA_COLUMNS[1:]), struct("fetched_at", "response_id")
    )
    metadata_df = (
        extract_response_items(responses_stream.dropDuplicates(["response_id"]))
        .groupBy("pmid")
        .agg(earliest_item.alias("item"), count("*").alias("n_responses"))
        .select("pmid", "item.*", "n_responses")
    )
    name = "publication_cache"
    quarantine_job = append_to_files(
        failed_responses(responses_stream), out, f"quarantine/{name}", pace
    )
    return upsert_changes(metadata_df, out, name, ["pmid"], pace).alongside(
        quarantine_job
    )
