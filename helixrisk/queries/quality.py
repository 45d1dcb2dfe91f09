"""Ingestion and data quality queries: landed files, rejected rows, profiling and identifier conflicts."""

from pyspark.sql import DataFrame, SparkSession

from helixrisk.operators import profiling
from helixrisk.plans import ingest, prepared, quarantine
from helixrisk.plans.merges import merge_evidence_files
from helixrisk.queries.workspace import create_run
from helixrisk.sources.tables import Inputs


def evidence_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all loadable landed evidence CSV files into one table of string columns, preserving row order."""
    return ingest.ingest_evidence_files(*create_run(spark, data_dir))


def vcf_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all loadable landed VCF files, plain or gzipped, as numbered text lines."""
    return ingest.ingest_genome_files(*create_run(spark, data_dir))


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's type, load status and size, and whether it duplicates an earlier file."""
    return ingest.audit_landed_files(*create_run(spark, data_dir))


def evidence_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the evidence to CSV and read it back. The round trip must preserve text, IDs and row order."""
    return ingest.hand_over_as_csv(*create_run(spark, data_dir))


def evidence_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed evidence files and return each pair's strongest evidence with its merge action."""
    return merge_evidence_files(*create_run(spark, data_dir))


def input_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence, feature and score rows that fail batch validation, with the rejection reason."""
    return quarantine.screen_inputs(*create_run(spark, data_dir))


def evidence_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw evidence text column for missing values, extra whitespace and numeric content."""
    return profiling.profile_columns(Inputs(spark, data_dir).read("evidence"))


def evidence_pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each pair's evidence: counts, conflicts and whether the displayed row is the strongest."""
    return profiling.profile_pairs(prepared.evidence(Inputs(spark, data_dir)))


def row_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs shared by multiple pairs and pairs with multiple IDs, both of which silently drop evidence."""
    inputs = Inputs(spark, data_dir)
    return profiling.find_id_conflicts(
        prepared.load_predictions(inputs), prepared.evidence(inputs)
    )


def gene_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gene symbols, aliases and IDs into connected components, linked by shared evidence rows."""
    return profiling.group_gene_aliases(Inputs(spark, data_dir).read("evidence"))
