"""Readers for files landed as raw bytes: evidence CSVs and genome files.

Spark's built-in readers cannot reject a whole file, parse each file by its own header or handle a corrupt gzip stream,
so files are parsed in tasks, from Arrow batches. Each file is decoded once into large chunks, which are buffered in
compressed form until the whole file is validated, so an invalid file produces no rows. The JVM splits the chunks into
rows and columns. Besides its rows, every file yields one *receipt*: a record of its row count and any rejection reason.
"""

import csv
import gzip
import io
import pickle
import sys
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from helixrisk.functions.text import as_read, or_empty
from helixrisk.operators.frames import first_that_holds, coalesce_zero
from helixrisk.operators.joins import skew_safe_join
from helixrisk.sources.tables import EVIDENCE_TEXT_COLUMNS
from helixrisk.staging import staged

ROWS, RECEIPTS = "row", "receipt"
ROWS_PER_BATCH = 4096
CHUNK_CHARACTERS = 1 << 20

# Decoding UTF-8 never produces a lone surrogate, so it is safe to use as a sentinel in decoded text.
_EOF_SENTINEL = chr(0xD800)


class RejectedFileError(Exception):
    """Raised when a file cannot be loaded. The message is the rejection reason."""


class _Chunk(NamedTuple):
    """Consecutive rows of a file: genome ``lines`` as one string, or CSV ``records`` and each known column's index."""

    n_rows: int
    lines: str | None = None
    records: Sequence[list[str]] | None = None
    places: list[int | None] | None = None


def file_kind() -> Column:
    """Classify a file as ``csv``, ``vcf``, ``vcf_gz`` or ``other``, using only the extension of ``file_name``."""
    extensions = {"csv": ".csv", "vcf": ".vcf", "vcf_gz": ".vcf.gz"}
    return first_that_holds(
        {
            kind: f"endswith(lower(file_name), '{ext}')"
            for kind, ext in extensions.items()
        },
        "other",
    )


def _parse_csv_records(content: bytes) -> Iterator[list[str]]:
    """Yield non-empty records. Lines end in LF, CRLF or a bare CR; an unclosed quote at EOF rejects the file."""
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    try:
        for record in filter(None, csv.reader(chain(lines, [_EOF_SENTINEL + ","]))):
            if record == [_EOF_SENTINEL, ""]:
                return
            yield record
    except UnicodeDecodeError:
        raise RejectedFileError("invalid_utf8") from None
    raise RejectedFileError("open_quote")


def _read_evidence_chunks(content: bytes) -> Iterator[_Chunk]:
    records = _parse_csv_records(content)
    header = next(records, None)
    if header is None:
        raise RejectedFileError("no_header")
    if len(set(header)) < len(header):
        raise RejectedFileError("repeated_header")
    column_indices = [
        header.index(name) if name in header else None for name in EVIDENCE_TEXT_COLUMNS
    ]
    for chunk in batched(records, ROWS_PER_BATCH):
        if max(map(len, chunk)) > len(header):
            raise RejectedFileError("overlong_record")
        yield _Chunk(len(chunk), records=chunk, places=column_indices)


def _read_genome_chunks(content: bytes, compressed: bool) -> Iterator[_Chunk]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if compressed
        else io.BytesIO(content)
    )
    reader = io.TextIOWrapper(stream, encoding="utf-8", errors="ignore")
    try:
        while text := reader.read(CHUNK_CHARACTERS) + reader.readline():
            lines = text.removesuffix("\n")
            yield _Chunk(lines.count("\n") + 1, lines)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        raise RejectedFileError("broken_gzip") from None


def _read_chunks(kind: str, content: bytes | None) -> Iterator[_Chunk]:
    if not content:
        raise RejectedFileError("empty")
    return (
        _read_evidence_chunks(content)
        if kind == "csv"
        else _read_genome_chunks(content, kind == "vcf_gz")
    )


def _iter_file_entries(
    kind: str, content: bytes | None, with_rows: bool
) -> Iterator[tuple[int, str | None, _Chunk]]:
    """Yield ``(row offset, rejection reason, chunk)`` for each chunk of a file, then for its receipt (an empty chunk)."""
    buffered, last_entry, n_rows = [], [], 0
    try:
        for chunk in _read_chunks(kind, content):
            buffered += (zlib.compress(pickle.dumps(entry), 1) for entry in last_entry)
            last_entry = [(n_rows, *chunk)] if with_rows else []
            n_rows += chunk.n_rows
    except RejectedFileError as error:
        yield 0, str(error), _Chunk(0)
        return
    for row_offset, *chunk_fields in chain(
        map(pickle.loads, map(zlib.decompress, buffered)), last_entry
    ):
        yield row_offset, None, _Chunk(*chunk_fields)
    yield n_rows, None, _Chunk(0)


def _parse_landed_files(
    landed_df: DataFrame, kinds: Sequence[str], with_rows: bool
) -> DataFrame:
    schema = StructType.fromDDL(
        "file_id bigint, number bigint, reason string, lines string, records array<array<string>>, places array<int>"
    )
    entry_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for file_id, kind, content in (
            file for batch in batches for file in zip(*batch.columns, strict=True)
        ):
            for row_offset, reason, chunk in _iter_file_entries(
                kind.as_py(), content.as_py(), with_rows
            ):
                buffer.append(
                    (
                        file_id.as_py(),
                        row_offset,
                        reason,
                        chunk.lines,
                        chunk.records,
                        chunk.places,
                    )
                )
                n_rows += chunk.n_rows + 1
                if n_rows >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, entry_type))
                    buffer, n_rows = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, entry_type))

    files_df = landed_df.select("file_id", file_kind().alias("kind"), "content").where(
        col("kind").isin(*kinds)
    )
    return files_df.mapInArrow(parse_batches, schema)


@dataclass(frozen=True)
class FileFormat:
    """A landed file format: its file kinds, and the SQL to split a chunk and extract each column from an ``item``."""

    kinds: Sequence[str]
    number: str
    split: str
    columns: Mapping[str, str]

    def unpack(self, landed_df: DataFrame) -> DataFrame:
        """Parse files into one table of rows and receipts, tagged by ``part``, so a single write commits both."""
        part_sql = first_that_holds.sql({ROWS: "place IS NOT NULL"}, RECEIPTS)
        row_number_sql = f"number + coalesce(place + 1, 0) AS {self.number}"
        column_exprs = (f"{expr} AS {name}" for name, expr in self.columns.items())
        entries_df = _parse_landed_files(landed_df, self.kinds, with_rows=True)
        exploded_df = entries_df.selectExpr(
            "*", f"posexplode_outer({self.split}) AS (place, item)"
        )
        return exploded_df.selectExpr(
            f"{part_sql} AS part", "file_id", row_number_sql, *column_exprs, "reason"
        )

    def rows(self, unpacked_df: DataFrame) -> DataFrame:
        """Return the rows of the accepted files, numbered from 1 within each file."""
        return unpacked_df.where(col("part") == ROWS).select(
            "file_id", self.number, *self.columns
        )

    def receipts(self, unpacked_df: DataFrame) -> DataFrame:
        """Return each file's ``n_rows`` and, if it was rejected, the ``reason``."""
        return unpacked_df.where(col("part") != ROWS).select(
            "file_id", col(self.number).alias("n_rows"), "reason"
        )


_EVIDENCE_COLUMN_EXPRS = {
    name: as_read.sql(f"get(item, places[{i}])")
    for i, name in enumerate(EVIDENCE_TEXT_COLUMNS)
}
EVIDENCE_FILES = FileFormat(("csv",), "record_no", "records", _EVIDENCE_COLUMN_EXPRS)
GENOME_FILES = FileFormat(
    ("vcf", "vcf_gz"), "line_no", r"split(lines, '\n')", {"line": or_empty.sql("item")}
)


def build_file_metadata(landed_df: DataFrame) -> DataFrame:
    """Return a staged table of the files with ``content`` replaced by ``kind``, ``n_bytes`` and ``digest``."""
    n_bytes = coalesce(octet_length("content"), lit(0)).cast("bigint")
    metadata_columns = {
        "kind": file_kind(),
        "n_bytes": n_bytes,
        "digest": sha2("content", 256),
    }
    return staged(landed_df.withColumns(metadata_columns).drop("content"))


def find_resent_files(metadata_df: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's name and content, with the original's id as ``resend_of``."""
    dedup_keys = ["file_name", "digest"]
    originals_df = (
        metadata_df.groupBy(dedup_keys)
        .agg(
            min_by("file_id", struct("landed_at", "file_id")).alias("resend_of"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        skew_safe_join(metadata_df, originals_df, dedup_keys)
        .where("file_id != resend_of")
        .select("file_id", "resend_of")
    )


def audit_files(landed_df: DataFrame) -> DataFrame:
    """Return each landed file's kind, load status, size, row count and the earlier file it duplicates, if any."""
    metadata_df = build_file_metadata(landed_df)
    receipts_df = _parse_landed_files(
        landed_df, [*EVIDENCE_FILES.kinds, *GENOME_FILES.kinds], with_rows=False
    )
    status_conditions = {
        "ignored": "kind = 'other'",
        "empty": "n_bytes = 0",
        "rejected": "reason IS NOT NULL",
    }
    return (
        metadata_df.join(
            receipts_df.selectExpr("file_id", "number AS n_rows", "reason"),
            "file_id",
            "left",
        )
        .join(find_resent_files(metadata_df), "file_id", "left")
        .withColumn("status", first_that_holds(status_conditions, "ok"))
        .select(
            "file_id", "kind", "status", "n_bytes", coalesce_zero("n_rows"), "resend_of"
        )
    )
