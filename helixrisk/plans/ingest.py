"""Ingest files from the landing folder and export input tables as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from helixrisk.sources.batches import AppendTable
from helixrisk.sources.landed import (
    EVIDENCE_FILES,
    GENOME_FILES,
    FileFormat,
    audit_files,
)
from helixrisk.sources.published import publish
from helixrisk.sources.raw_files import (
    read_landed_files,
    read_genome_lines,
    list_genome_uploads,
)
from helixrisk.sources.tables import Inputs


def import_genomes(
    spark: SparkSession, files: str, out: str, drug: str | None = None
) -> DataFrame:
    """Load a VCF file, or a folder of them, into the ``uploads`` and ``vcf_lines`` tables that an analysis reads."""
    publish(read_genome_lines(spark, files), f"{out}/vcf_lines")
    return publish(list_genome_uploads(spark, files, drug), f"{out}/uploads")


def land_files(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Load a landing folder into the ``landed_files`` table read by the audit, ingest and evidence merge jobs."""
    return publish(read_landed_files(spark, files), f"{out}/landed_files")


def get_ingest_table(
    spark: SparkSession, folder: str, file_format: FileFormat
) -> AppendTable:
    """Return the table that stores a file format's ingested rows along with one load receipt per file."""
    columns_ddl = ", ".join(f"{name} string" for name in file_format.columns)
    return AppendTable(
        spark,
        folder,
        f"part string, file_id bigint, {file_format.number} bigint, {columns_ddl}, reason string",
    )


def _load_new_files(
    inputs: Inputs, out: str, name: str, file_format: FileFormat
) -> DataFrame:
    """Ingest files with no load receipt yet. Rows and receipts are committed in one batch, so each file loads once."""
    table = get_ingest_table(inputs.spark, f"{out}/{name}", file_format)
    landed = inputs.read("landed_files")
    batch_id = table.next_batch()
    if batch_id:
        landed = landed.join(file_format.receipts(table.read()), "file_id", "left_anti")
    table.write(file_format.unpack(landed.sortWithinPartitions("file_id")), batch_id)

    stored = table.read()
    rejected = (
        file_format.receipts(stored)
        .filter(isnotnull("reason"))
        .select("file_id", "reason")
    )
    publish(rejected, f"{out}/quarantine/{name}")
    return file_format.rows(stored)


def ingest_evidence_files(inputs: Inputs, out: str) -> DataFrame:
    """Ingest new evidence CSV files into one table of string columns, parsing each file with its own header."""
    return _load_new_files(inputs, out, "evidence_files", EVIDENCE_FILES)


def ingest_genome_files(inputs: Inputs, out: str) -> DataFrame:
    """Ingest new genome files, plain or gzip, as numbered lines clustered by file."""
    return _load_new_files(inputs, out, "genome_files", GENOME_FILES)


def audit_landed_files(inputs: Inputs, out: str) -> DataFrame:
    """Publish each landed file's type, whether it can be loaded, how much data it has and whether it is a duplicate."""
    return publish(audit_files(inputs.read("landed_files")), f"{out}/file_audit")


def hand_over_as_csv(inputs: Inputs, out: str, table: str = "evidence") -> DataFrame:
    """Publish an input table as CSV and read it back the way a downstream stage would."""
    publish(inputs.read(table), f"{out}/{table}", "csv")
    return Inputs(inputs.spark, out).read(table)
