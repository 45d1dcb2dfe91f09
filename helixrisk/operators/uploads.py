"""Route analysis requests: genome files get their own findings, other files get a subset of the stored release.

A *scope* is the key that identifies an analysis's records. Thousands of requests may select the same rows, or even the
whole release, so each selection is stored once per scope rather than duplicated per upload.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    struct,
    when,
)

from helixrisk.functions.text import or_empty, trimmed
from helixrisk.operators.drug_match import ANY_DRUG, match_names
from helixrisk.operators.findings import Genomes, is_genome_file
from helixrisk.operators.frames import coalesce_zero
from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged

GENOME_ROUTE, STORED_ROUTE = "vcf", "stored"
REGISTER_COLUMNS = (
    "upload_id",
    "route",
    "status",
    "n_records",
    "gene_display",
    "drug_used",
)


def _explode_drug_names(payload: DataFrame) -> DataFrame:
    return payload.withColumn("name", explode(array(lower("drug_name"), lit(ANY_DRUG))))


def _genome_scope() -> Column:
    return concat(lit("upload:"), col("upload_id").cast("string")).alias("scope")


@dataclass(frozen=True)
class StoredSelections:
    """Non-genome uploads and the drug names matched by each distinct drug query."""

    requests: DataFrame
    names: DataFrame
    payload: DataFrame

    @classmethod
    def resolve(cls, uploads: DataFrame, payload: DataFrame) -> "StoredSelections":
        """Match every distinct drug query once against the payload's distinct drug names."""
        trimmed_query = trimmed("drug_query")
        requests = uploads.filter(~is_genome_file()).select(
            "upload_id",
            trimmed_query.alias("typed"),
            lower(trimmed_query).alias("query"),
        )
        drug_stats = staged(
            _explode_drug_names(payload)
            .groupBy("name")
            .agg(
                count("*").alias("n_rows"),
                F.min(struct("prediction_no", "gene", "drug_name")).alias("first"),
            )
        )
        matched = match_names(
            requests.select("query").distinct(),
            drug_stats.select("name").filter(col("name") != ANY_DRUG),
        )
        scope = when(
            col("tier") == "substring", concat(lit("fragment:"), "query")
        ).otherwise(concat(lit("drug:"), "name"))
        return cls(
            requests,
            staged(matched.withColumn("scope", scope).join(drug_stats, "name", "left")),
            payload,
        )

    def per_upload(self) -> DataFrame:
        """Return each upload's ``tier``, ``scope``, ``matched_name``, ``n_rows`` and ``first`` selected row."""
        query_totals = self.names.groupBy("query", "tier", "scope").agg(
            F.sum("n_rows").alias("n_rows"), F.min("first").alias("first")
        )
        matched_name = when(~col("tier").isin("blank", "none"), col("first.drug_name"))
        return skew_safe_join(self.requests, query_totals, ["query"]).select(
            "upload_id",
            "typed",
            "tier",
            "scope",
            matched_name.alias("matched_name"),
            coalesce_zero("n_rows"),
            "first",
        )

    def members(self) -> DataFrame:
        """Return the ``scope`` to ``row_id`` mapping."""
        scopes = self.names.select("scope", "name").distinct()
        return skew_safe_join(
            _explode_drug_names(self.payload), scopes, ["name"]
        ).select("scope", "row_id")


@dataclass(frozen=True)
class AnalysisResults:
    """Results of all analysis requests against one payload."""

    payload: DataFrame
    genomes: Genomes
    matches: DataFrame
    stored: StoredSelections

    def register(self) -> DataFrame:
        """Return one row per upload with :data:`REGISTER_COLUMNS` and the ``scope`` of its records."""
        genome_rows = self.genomes.outcomes(self.matches).select(
            "*", lit(GENOME_ROUTE).alias("route"), _genome_scope()
        )
        stored_rows = self.stored.per_upload().select(
            "upload_id",
            lit(STORED_ROUTE).alias("route"),
            when(col("n_rows") > 0, "ok").otherwise("no_findings").alias("status"),
            col("n_rows").alias("n_records"),
            or_empty("first.gene").alias("gene_display"),
            coalesce("matched_name", "typed").alias("drug_used"),
            "scope",
        )
        return stored_rows.unionByName(genome_rows)

    def members(self) -> DataFrame:
        """Return the ``scope`` to ``row_id`` mapping for both routes."""
        return self.stored.members().unionByName(
            self.matches.select(_genome_scope(), "row_id")
        )
