"""Input table schemas, path resolution and loading."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.sources import filesystem
from helixrisk.sources.batches import is_batch_table, read_batches
from helixrisk.sources.csv_files import read_csv
from helixrisk.sources.published import current_version
from helixrisk.sources.raw_files import read_code_table
from helixrisk.staging import current_scratch_folder

# Code tables can also be supplied as arrays in a single JSON document.
_CODE_LISTS = {"gene_codes": "genes", "drug_codes": "drugs"}
# Spark does not divide a scan into splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


@dataclass(frozen=True)
class Table:
    """An input table's columns and their types.

    ``position`` names the column that holds the source row order; it is generated on read for a CSV that lacks it.
    ``task_kb`` is the target stored size per task, in kilobytes, for tables whose rows are expensive to parse. If such
    a table is too small for Spark to split, it is repartitioned across the cores by ``row_key``.
    """

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    position: str | None = None
    task_kb: int | None = None
    row_key: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


EVIDENCE_TEXT_COLUMNS = _string_columns(
    """gene gene_name gene_id drug_name_curated drug_name_registry drug_name drug_norm row_id variant_haplotypes alleles
    pmid pmid_extra pmid_n publication_year curation_year evidence_strength evidence_strength_num phenotype_category
    phenotype_dominant significance sentence notes moa indications atc drug_frequency gene_frequency"""
)

TABLES = {
    "evidence": Table(
        {"evidence_no": "bigint"}, EVIDENCE_TEXT_COLUMNS, position="evidence_no"
    ),
    "scored_predictions": Table(
        {
            "prediction_no": "bigint",
            **_string_columns(
                "gene drug_name p_tree_a p_tree_b p_net y_tree_a y_tree_b y_net"
            ),
        },
        {**_string_columns("row_id true_label"), "scored_at": "timestamp"},
        position="prediction_no",
    ),
    "ml_examples": Table(
        {"example_no": "bigint"},
        position="example_no",
        task_kb=400,
        row_key=("example_no",),
    ),
    "gene_codes": Table({"name": "string", "code": "bigint"}),
    "drug_codes": Table({"name": "string", "code": "bigint"}),
    "uploads": Table(
        {"upload_id": "bigint", **_string_columns("file_name drug_query")},
        {"received_at": "timestamp"},
    ),
    "vcf_lines": Table(
        {"upload_id": "bigint", "line_no": "bigint", "line": "string"},
        task_kb=250,
        row_key=("upload_id", "line_no"),
    ),
    "landed_files": Table(
        {
            "file_id": "bigint",
            "file_name": "string",
            "landed_at": "timestamp",
            "content": "binary",
        },
        task_kb=1000,
        row_key=("file_id",),
    ),
    "literature_responses": Table(
        {
            "response_id": "bigint",
            "fetched_at": "timestamp",
            "http_status": "int",
            "body": "string",
        },
        task_kb=100,
        row_key=("response_id",),
    ),
    "literature_searches": Table(
        {
            "search_id": "bigint",
            **_string_columns("gene drug_name"),
            "searched_at": "timestamp",
            "http_status": "int",
            "body": "string",
        }
    ),
    "literature_service": Table(
        {
            "entry_no": "bigint",
            **_string_columns("kind request"),
            "http_status": "int",
            "body": "string",
        },
        position="entry_no",
    ),
    "questions": Table(
        {"question_id": "bigint", "upload_id": "bigint", "message": "string"},
        {"asked_at": "timestamp"},
    ),
    "export_requests": Table(
        {"request_id": "bigint", **_string_columns("gene drug_name")},
        position="request_id",
    ),
    "payload": Table(
        _string_columns("gene drug_name"),
        {"prediction_no": "bigint"},
        position="prediction_no",
    ),
}


class Inputs:
    """Locates and reads a run's input tables, from ``<folder>/<table>.parquet`` or ``.csv``, or a per-table path.

    A path may be a Parquet or CSV file, a folder of such files, or a published or batch table written by another
    job. ``renames`` maps source column names to the declared ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        renames: Mapping[str, str] | None = None,
        **paths: str,
    ):
        unknown_tables = sorted(set(paths) - set(TABLES))
        if unknown_tables:
            raise InvalidInputError(
                f"Unknown input tables: {', '.join(unknown_tables)}"
            )
        self.spark = spark
        self._folder = folder
        self._renames = dict(renames or {})
        self._paths = paths
        self._frames: dict[tuple[str, str | None], DataFrame] = {}
        self._loading = {table: Lock() for table in TABLES}

    def replacing(self, **paths: str) -> "Inputs":
        """Return a copy of these inputs with the given table paths overridden."""
        return Inputs(
            self.spark, self._folder, self._renames, **{**self._paths, **paths}
        )

    def _candidates(self, table: str) -> list[str]:
        if table in self._paths:
            return [str(self._paths[table])]
        return (
            [f"{self._folder}/{table}{ext}" for ext in (".parquet", ".csv", "")]
            if self._folder
            else []
        )

    def has(self, table: str) -> bool:
        """Return whether an optional table was provided."""
        return table in self._paths or any(
            filesystem.exists(self.spark, path) for path in self._candidates(table)
        )

    def path(self, table: str) -> str:
        """Return the file or folder that contains the table's data."""
        candidates = self._candidates(table)
        for path in candidates:
            if filesystem.exists(self.spark, path):
                return current_version(self.spark, path) or path
        raise MissingInputError(
            f"Input {table} not found; looked for {', '.join(candidates) or 'no path'}"
        )

    def _is_csv(self, path: str) -> bool:
        return path.lower().endswith((".csv", ".csv.gz")) or filesystem.any_match(
            self.spark, path, "*.csv*"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table cast to its declared types. Fail fast if the table or a required column is missing."""
        # Reading a CSV table stages it, so load each table only once per scratch folder.
        cache_key = table, current_scratch_folder()
        with self._loading[table]:
            if cache_key not in self._frames:
                self._frames[cache_key] = self._load(table)
        return self._frames[cache_key]

    def _load(self, table: str) -> DataFrame:
        spec, path = TABLES[table], self.path(table)
        if table in _CODE_LISTS and path.endswith(".json"):
            df = read_code_table(self.spark, path, _CODE_LISTS[table])
        elif is_batch_table(self.spark, path):
            df = read_batches(self.spark, path)
        elif self._is_csv(path):
            df = read_csv(self.spark, path, spec.position)
        else:
            df = self.spark.read.parquet(path)
        if self._renames:
            df = df.withColumnsRenamed(self._renames)
        source_types = dict(df.dtypes)
        missing_columns = [name for name in spec.required if name not in source_types]
        if missing_columns:
            raise InvalidInputError(
                f"Input {table} at {path} lacks the columns {', '.join(missing_columns)}"
            )
        casts = {
            name: col(name).try_cast(dtype)
            for name, dtype in spec.columns.items()
            if source_types.get(name, dtype) != dtype
        }
        if casts:
            df = df.withColumns(casts)
        return self._spread(df, spec, path)

    def _spread(self, df: DataFrame, spec: Table, path: str) -> DataFrame:
        if spec.task_kb is None:
            return df
        size_bytes = filesystem.total_bytes(self.spark, path)
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // (spec.task_kb << 10),
        )
        return (
            df.repartition(num_partitions, *spec.row_key)
            if num_partitions >= 2 * (1 + size_bytes // _MIN_SPLIT_BYTES)
            else df
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's Parquet files with the declared schema. Files added later arrive in new micro-batches."""
        spec, path = TABLES[table], self.path(table)
        if (
            path not in self._candidates(table)
            or self._is_csv(path)
            or is_batch_table(self.spark, path)
        ):
            # A published table is replaced in full, so a stream would reprocess all of its rows as new.
            raise InvalidInputError(
                f"Only Parquet files that are added to can be streamed, which {path} is not"
            )
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file source requires a folder or a glob, so a single file is passed as a glob that matches only that file.
        folder, _, name = filesystem.escape_glob(path).rpartition("/")
        source_path = (
            f"{folder or '.'}/{{{name}}}"
            if filesystem.is_file(self.spark, path)
            else path
        )
        return self._spread(reader.parquet(source_path), spec, path)

    def stamp(self, *tables: str, **settings: object) -> str:
        """Return a short fingerprint of the tables' files and the run's settings, so a restart can skip finished work."""
        paths = [self.path(table) for table in tables]
        hash_inputs = [
            paths,
            paths and filesystem.fingerprint_files(self.spark, paths),
            self._renames,
            settings,
        ]
        return hashlib.sha256(
            json.dumps(hash_inputs, sort_keys=True, default=repr).encode()
        ).hexdigest()[:16]
