"""Build input tables from raw files: a folder of genome files, a landing folder, or a JSON lookup document."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, substring_index

from helixrisk.errors import MissingInputError
from helixrisk.operators.ranking import with_row_number
from helixrisk.sources import filesystem
from helixrisk.sources.block_gzip import SPLIT_BYTES, split_block_gzip

_GENOME_FILE_GLOB = "*.[vV][cC][fF]{,.gz}"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def _recursive_reader(
    spark: SparkSession, path: str, glob_filter: str = "*"
) -> DataFrameReader:
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No files at {path}")
    return spark.read.options(recursiveFileLookup="true", pathGlobFilter=glob_filter)


def _file_id_sql(*metadata_fields: str) -> str:
    """Build SQL that hashes file metadata into a non-negative id that is stable across runs."""
    return f"shiftrightunsigned(xxhash64({', '.join(f'_metadata.{field}' for field in metadata_fields)}), 1)"


def list_genome_uploads(
    spark: SparkSession, path: str, drug: str | None = None
) -> DataFrame:
    """Build an ``uploads`` table with one row per VCF file under ``path``, without reading file contents."""
    return (
        _recursive_reader(spark, path, _GENOME_FILE_GLOB)
        .load(path, "binaryFile")
        .select(
            expr(_file_id_sql("file_path")).alias("upload_id"),
            substring_index("path", "/", -1).alias("file_name"),
            lit(drug).cast("string").alias("drug_query"),
            col("modificationTime").alias("received_at"),
        )
    )


def read_genome_lines(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read VCF files of any size under ``path`` into a ``vcf_lines`` table. Invalid UTF-8 is dropped.

    Uncompressed files and block-gzip files larger than ``split_bytes`` are split across tasks. Any other gzip file is
    read by a single task, and line numbering then redistributes its rows evenly. The result is the same either way.
    """
    upload_id_sql = _file_id_sql("file_path")
    files_df = _recursive_reader(spark, path, _GENOME_FILE_GLOB).load(
        path, "binaryFile"
    )
    large_gzip_df = files_df.filter(
        col("path").endswith(".gz") & (col("length") > split_bytes)
    )
    split = split_block_gzip(
        large_gzip_df.selectExpr(
            f"{upload_id_sql} file_id", "_metadata.file_path uri", "length"
        ),
        split_bytes,
    )

    unsplit_filter = (
        f"{upload_id_sql} NOT IN ({', '.join(map(str, split.file_ids))})"
        if split.file_ids
        else "true"
    )
    lines_df = (
        _recursive_reader(spark, path, _GENOME_FILE_GLOB)
        .text(path)
        .filter(unsplit_filter)
        .selectExpr(
            f"{upload_id_sql} AS upload_id",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    numbered_df = with_row_number(
        lines_df, ["upload_id"], ["block", "place"], "line_no"
    ).select("upload_id", "line_no", "line")
    sanitized_line = expr(f"replace(make_valid_utf8(line), '{_REPLACEMENT_CHARACTER}')")
    return numbered_df.union(
        split.lines.withColumn("line", col("line").cast("string"))
    ).withColumn("line", sanitized_line)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into a ``landed_files`` table. An overwritten file gets a new id."""
    return (
        _recursive_reader(spark, path)
        .load(path, "binaryFile")
        .selectExpr(
            f"{_file_id_sql('file_path', 'file_modification_time')} AS file_id",
            "substring_index(path, '/', -1) AS file_name",
            "modificationTime AS landed_at",
            "content",
        )
    )


def read_code_table(spark: SparkSession, path: str, field_name: str) -> DataFrame:
    """Read a code table from JSON such as ``{"genes": [...], "drugs": [...]}``. A name's code is its array index."""
    document_df = spark.read.json(
        path, f"{field_name} array<string>", multiLine=True, mode="FAILFAST"
    )
    return document_df.select(posexplode(field_name).alias("code", "name"))
