"""Streaming jobs for genome lines and whole genome files. Matching uses a payload snapshot taken at job start."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from helixrisk.functions.text import or_empty
from helixrisk.operators.ensemble import DEFAULT_WEIGHTS, Weights
from helixrisk.operators.findings import (
    TOKEN_KEY,
    Genomes,
    TokenCatalogue,
    TokenSieve,
    explode_curated_tokens,
    enrich_findings,
)
from helixrisk.operators.joins import join_stream
from helixrisk.operators.payload import PAIR_KEY, summarise
from helixrisk.operators.signals import SIGNAL_COLUMNS, extract_line_tokens
from helixrisk.plans import prepared
from helixrisk.sources.batches import STREAM_BUCKETS, AppendTable, UpsertTable
from helixrisk.sources.landed import GENOME_FILES
from helixrisk.sources.tables import Inputs
from helixrisk.staging import scratch, staged, run_concurrently
from helixrisk.streaming.running import (
    CATCH_UP_TRIGGER,
    StreamTrigger,
    StreamingJob,
    append_to_files,
    for_each_batch,
)

_SIGNALS_SCHEMA = "upload_id bigint, kind string, token string, first_line_no bigint"
_FINDINGS_SCHEMA = """file_id bigint, row_id string, gene string, drug_name string, weighted_prob double,
    weighted_pred int, variant_hit boolean, summary string"""
_OUTCOMES_SCHEMA = "file_id bigint, status string, n_records bigint, reason string"


def track_signals(
    inputs: Inputs,
    out: str,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
    buckets: int = STREAM_BUCKETS,
) -> StreamingJob:
    """Upsert each genome's genes, variants and alleles as its lines arrive across micro-batches.

    Token cardinality is too high for the state store. Instead, each batch writes its own first line number per token,
    and the table resolves duplicate keys to the minimum.
    """
    name = "signals"
    table = UpsertTable(
        inputs.spark,
        f"{out}/{name}",
        _SIGNALS_SCHEMA,
        SIGNAL_COLUMNS,
        "first_line_no",
        buckets,
    )

    def upsert_batch(lines_df: DataFrame, batch_id: int) -> None:
        first_seen_df = (
            extract_line_tokens(lines_df)
            .groupBy(*SIGNAL_COLUMNS)
            .agg(F.min("line_no").alias("first_line_no"))
        )
        table.write(first_seen_df, batch_id)

    lines_stream = inputs.stream("vcf_lines", pace.files_per_batch)
    return StreamingJob(
        [for_each_batch(lines_stream, upsert_batch, out, name, pace)], table.read
    )


def raise_toxic_alerts(
    inputs: Inputs,
    out: str,
    weights: Weights = DEFAULT_WEIGHTS,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> StreamingJob:
    """Append one alert per genome and toxic pair, in the first batch that contains the pair's variant or allele."""
    toxic_pairs_df = prepared.payload(inputs, weights).filter(col("weighted_pred") == 1)
    toxic_tokens_df = staged(
        explode_curated_tokens(toxic_pairs_df, or_empty).select(
            *TOKEN_KEY, *PAIR_KEY, "weighted_prob"
        )
    )
    tokens_df = extract_line_tokens(
        inputs.stream("vcf_lines", pace.files_per_batch), ["variant", "allele"]
    )
    candidates_df = TokenSieve.of(toxic_tokens_df).stored().narrow(tokens_df)
    alerts_df = join_stream(candidates_df, toxic_tokens_df, TOKEN_KEY).select(
        "upload_id", *PAIR_KEY, "weighted_prob"
    )
    return append_to_files(
        alerts_df.dropDuplicates(["upload_id", "row_id"]), out, "toxic_alerts", pace
    )


def analyse_landing_genomes(
    inputs: Inputs,
    out: str,
    weights: Weights = DEFAULT_WEIGHTS,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> StreamingJob:
    """Parse and analyse raw genome files as they land, appending their findings and one outcome row per file."""
    spark = inputs.spark
    findings_table = AppendTable(spark, f"{out}/file_findings", _FINDINGS_SCHEMA)
    outcomes_table = AppendTable(spark, f"{out}/file_outcomes", _OUTCOMES_SCHEMA)
    payload_df, catalogue = run_concurrently(
        spark,
        lambda: staged(summarise(prepared.payload(inputs, weights))),
        lambda: TokenCatalogue.of(prepared.evidence(inputs)),
    )

    @scratch(spark)
    def analyse_batch(files_df: DataFrame, batch_id: int) -> None:
        parsed_df = staged(GENOME_FILES.unpack(files_df), spark)
        file_status_df = GENOME_FILES.receipts(parsed_df).withColumnRenamed(
            "file_id", "upload_id"
        )
        tokens_df = extract_line_tokens(
            GENOME_FILES.rows(parsed_df).withColumnRenamed("file_id", "upload_id")
        )
        genomes = Genomes.profile(
            file_status_df.select("upload_id", lit("").alias("drug_query")),
            tokens_df,
            catalogue,
        )
        matches_df = genomes.match(payload_df)
        file_id = col("upload_id").alias("file_id")
        findings_df = enrich_findings(matches_df, payload_df).select(
            file_id,
            *PAIR_KEY,
            "weighted_prob",
            "weighted_pred",
            "variant_hit",
            "summary",
        )
        status = (
            when(isnotnull("reason"), "rejected")
            .otherwise(col("status"))
            .alias("status")
        )
        outcomes_df = (
            genomes.outcomes(matches_df)
            .join(file_status_df, "upload_id")
            .select(file_id, status, "n_records", "reason")
        )
        run_concurrently(
            spark,
            lambda: findings_table.write(
                findings_df.hint("rebalance", "file_id").sortWithinPartitions(
                    "file_id"
                ),
                batch_id,
            ),
            lambda: outcomes_table.write(outcomes_df, batch_id),
        )

    files_stream = inputs.stream("landed_files", pace.files_per_batch)
    return StreamingJob(
        [for_each_batch(files_stream, analyse_batch, out, "file_findings", pace)],
        findings_table.read,
    )
