"""Tables written in numbered batches. Writes are idempotent, so a replayed batch is stored exactly once.

A batch is a published version whose layout file lists the *parts* (folders of Parquet files) that make up the table as
of that batch. Size-tiered compaction merges parts once enough of a similar size accumulate. This keeps the part count
low as history grows, rewrites each row a logarithmic number of times, and never rereads a large part for small batches.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from helixrisk.errors import MissingInputError
from helixrisk.operators.ranking import first_per_key
from helixrisk.sources import filesystem
from helixrisk.sources.published import (
    BUCKET,
    LAYOUT_FILE,
    VERSION_PATTERN,
    committing,
    find_latest_complete_folder,
    next_version_name,
)
from helixrisk.sources.retention import current_expiry

BATCH_PATTERN = f"batch-*/{VERSION_PATTERN}"
COMPACTION_INTERVAL = 8
STREAM_BUCKETS = 32
# Parts up to SMALL_PART_BYTES share the lowest tier. Append-only parts of FULL_PART_BYTES or more gain nothing from compaction.
SMALL_PART_BYTES = 64 << 10
FULL_PART_BYTES = 1 << 30
COMPACTED_FILE_BYTES = 128 << 20


def _layout(spark: SparkSession, folder: str) -> dict:
    latest_version = find_latest_complete_folder(spark, folder, BATCH_PATTERN)
    return (
        filesystem.read_json(spark, f"{latest_version}/{LAYOUT_FILE}")
        if latest_version
        else {"batch": -1, "parts": {}, "shape": {}}
    )


class AppendTable:
    """An append-only table. Batches are committed atomically, and batch IDs are strictly increasing."""

    _full_part_bytes: float = FULL_PART_BYTES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.merge_every = merge_every
        self._expiry = current_expiry.get()

    def _shape(self) -> dict:
        return {"schema": self.schema}

    def _scan(self, parts: Iterable[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def _merged(self, parts: Mapping[str, dict]) -> DataFrame:
        num_files = math.ceil(
            sum(metadata["bytes"] for metadata in parts.values()) / COMPACTED_FILE_BYTES
        )
        return self._scan(parts, self.schema).coalesce(num_files)

    def _described(self, part: str, bucket: int) -> dict:
        return {
            "bucket": bucket,
            "bytes": filesystem.total_bytes(self.spark, f"{self.folder}/{part}"),
        }

    def _store(self, rows: DataFrame, relative_path: str) -> dict[str, dict]:
        """Write ``rows`` under ``relative_path`` and return the new parts with their metadata."""
        rows.write.parquet(f"{self.folder}/{relative_path}")
        return {relative_path: self._described(relative_path, 0)}

    def _due(self, parts: Mapping[str, dict]) -> dict[str, dict]:
        """Return the parts to compact: those whose bucket has at least ``merge_every`` parts in the same size tier."""
        tiers = defaultdict(dict)
        for part, metadata in parts.items():
            if metadata["bytes"] < self._full_part_bytes:
                level = math.ceil(
                    math.log(
                        max(1, metadata["bytes"] / SMALL_PART_BYTES), self.merge_every
                    )
                )
                tiers[metadata["bucket"], level][part] = metadata
        return {
            part: metadata
            for tier in tiers.values()
            if len(tier) >= self.merge_every
            for part, metadata in tier.items()
        }

    def next_batch(self) -> int:
        """Return the next batch ID, for writers that have no streaming checkpoint to track it."""
        return _layout(self.spark, self.folder)["batch"] + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed."""
        return batch_id < self.next_batch()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id``; do nothing if that batch is already committed."""
        layout = _layout(self.spark, self.folder)
        batch_dir = f"batch-{batch_id:010d}"
        if batch_id <= layout["batch"]:
            return
        version_dir = (
            f"{batch_dir}/{next_version_name(self.spark, f'{self.folder}/{batch_dir}')}"
        )
        with committing(
            self.spark, self.folder, version_dir, BATCH_PATTERN, self._expiry
        ) as referenced_versions:
            parts = layout["parts"] | self._store(rows, f"{version_dir}/changes")
            if parts_to_compact := self._due(parts):
                unchanged_parts = {
                    part: metadata
                    for part, metadata in parts.items()
                    if part not in parts_to_compact
                }
                parts = unchanged_parts | self._store(
                    self._merged(parts_to_compact), f"{version_dir}/merged"
                )
            layout = {"batch": batch_id, "parts": parts, "shape": self._shape()}
            filesystem.write_json(
                self.spark, f"{self.folder}/{version_dir}/{LAYOUT_FILE}", layout
            )
            referenced_versions.update("/".join(part.split("/")[:2]) for part in parts)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan(_layout(self.spark, self.folder)["parts"], self.schema)


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key. Batches store only changed rows, and reads deduplicate by key.

    The row from the latest batch is kept or, if ``least`` names a column, the row with its smallest value. Rows are
    hash-partitioned into ``buckets`` by the first of the ``keys``, and each bucket has its own parts. The bucket count
    is fixed when the table is created.
    """

    # Compaction drops superseded rows, so it is worthwhile at any part size.
    _full_part_bytes = math.inf

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        least: str | None = None,
        buckets: int = 1,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, folder, schema, merge_every)
        self.keys = list(keys)
        self.least = least
        self.buckets = _layout(spark, folder)["shape"].get("buckets", buckets)

    def _shape(self) -> dict:
        return {
            "schema": self.schema,
            "keys": self.keys,
            "least": self.least,
            "buckets": self.buckets,
        }

    def _bucket(self) -> Column:
        return pmod(xxhash64(col(self.keys[0]).cast("string")), lit(self.buckets))

    def _rows(self, parts: Iterable[str]) -> DataFrame:
        return self._scan(parts, f"{self.schema}, _batch bigint")

    def _winners(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, [self.least or desc("_batch")])

    def _merged(self, parts: Mapping[str, dict]) -> DataFrame:
        return self._winners(self._rows(parts))

    def _store(self, rows: DataFrame, relative_path: str) -> dict[str, dict]:
        folder = f"{self.folder}/{relative_path}"
        bucketed_df = rows.withColumn(BUCKET, self._bucket())
        (
            bucketed_df.hint("rebalance", BUCKET) if self.buckets > 1 else bucketed_df
        ).write.partitionBy(BUCKET).parquet(folder)
        written_buckets = (
            int(path.rpartition("=")[2])
            for path in filesystem.glob(self.spark, folder, f"{BUCKET}=*")
        )
        parts = {
            f"{relative_path}/{BUCKET}={bucket}": bucket for bucket in written_buckets
        }
        return {part: self._described(part, bucket) for part, bucket in parts.items()}

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must contain each key at most once."""
        if self.has_batch(batch_id):
            # A replayed batch of a stateful stream must still be executed, or its state would not be committed.
            rows.write.format("noop").mode("append").save()
        else:
            super().write(
                rows.withColumn("_batch", lit(batch_id).cast("bigint")), batch_id
            )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key. If ``keys`` is given, filter to those and scan only their buckets."""
        parts = {
            part: metadata["bucket"]
            for part, metadata in _layout(self.spark, self.folder)["parts"].items()
        }
        if keys is not None and parts:
            matching_buckets = {
                bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
            }
            parts = {
                part: bucket
                for part, bucket in parts.items()
                if bucket in matching_buckets
            }
        rows = self._rows(parts)
        if keys is not None:
            rows = rows.join(keys, self.keys, "left_semi")
        return (
            self._winners(rows) if len(parts) > len(set(parts.values())) else rows
        ).drop("_batch")


def is_batch_table(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains an append or upsert table."""
    return find_latest_complete_folder(spark, folder, BATCH_PATTERN) is not None


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current rows of an append or upsert table, for readers other than the job that writes it."""
    table_config = _layout(spark, folder)["shape"]
    if not table_config:
        raise MissingInputError(f"No batch has been stored at {folder}")
    return (UpsertTable if "keys" in table_config else AppendTable)(
        spark, folder, **table_config
    ).read()
