"""Parallel reader for large block-gzip files.

Genomes are usually compressed as BGZF (SAM/BAM specification, section 4.1): a sequence of gzip *members* of at most
64 KB, each with its size in its header. Spark treats this as plain gzip and reads the whole file in one task. This
module divides the file into byte-range *splits*. Each split owns the members that start within it and the lines that
start after a line terminator in those members.

The first pass finds each split's first member and counts its lines. A file is split only if each split's members end
exactly where the next split's begin, so false header matches are harmless. The second pass then assigns final line
numbers without shuffling any lines. Tasks open files through PyArrow; files that cannot be opened, are plain gzip or
are corrupt are left for the caller to handle.
"""

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from math import ceil
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    sequence,
)

from helixrisk.staging import staged

# Genomes compress about 8:1, so a split decompresses to roughly the size of a Spark partition of an uncompressed file.
SPLIT_BYTES = 16 << 20
MAX_MEMBER_BYTES = 1 << 16

# A gzip header whose first extra field, BC, holds the member size minus one.
_HEADER = re.compile(rb"\x1f\x8b\x08\x04.{8}BC\x02\x00(..)", re.DOTALL)
_HEADER_BYTES = 18
# A CR only counts as a line terminator once the next byte has been read, since it could be the start of a CRLF.
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_BUFFER_BYTES = 2 << 20


class SplitFiles(NamedTuple):
    """The ``file_ids`` of the splittable files, and their ``lines`` as ``file_id``, ``line_no`` and binary ``line``."""

    file_ids: list[int]
    lines: DataFrame


def _open_file(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _read_next_member(file: BinaryIO) -> bytes | None:
    """Decompress the member at the current offset and verify its checksum. Return None at end of file."""
    if not (header := file.read(_HEADER_BYTES)):
        return None
    if (header_match := _HEADER.match(header)) and (
        size := int.from_bytes(header_match[1], "little") + 1
    ) > _HEADER_BYTES:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        data = decompressor.decompress(header + file.read(size - _HEADER_BYTES))
        if decompressor.eof and not decompressor.unused_data:
            return data
    raise zlib.error("not a block-gzip member")


def _find_first_member(file: BinaryIO, start: int) -> int:
    """Return the offset of the first valid member at or after ``start``, or the end of the search window if none."""
    file.seek(start)
    search_window = file.read(MAX_MEMBER_BYTES + _HEADER_BYTES)
    for header_match in _HEADER.finditer(search_window):
        file.seek(start + header_match.start())
        with suppress(zlib.error):
            _read_next_member(file)
            return start + header_match.start()
    return start + len(search_window)


class _Split:
    """The members starting at offsets in [``first``, ``end``). Reading sets ``following`` to the next member's offset."""

    def __init__(self, file: BinaryIO, first: int, end: int):
        self._file = file
        self._first = first
        self._end = end
        self.following = first

    def _texts(self) -> Iterator[bytes]:
        """Yield decompressed, line-aligned chunks, reading past the split's end through the next line terminator."""
        self._file.seek(self._first)
        buffer = bytearray()
        while (
            self._file.tell() < self._end
            and (data := _read_next_member(self._file)) is not None
        ):
            buffer += data
            if len(buffer) >= _BUFFER_BYTES and (
                line_end := _LINE_END.search(buffer, len(buffer) - len(data))
            ):
                yield bytes(buffer[: line_end.end()])
                buffer = buffer[line_end.end() :]
        self.following = self._file.tell()
        split_boundary, line_end = len(buffer), None
        while not line_end and (data := _read_next_member(self._file)) is not None:
            buffer += data
            line_end = _LINE_END.search(
                buffer, max(split_boundary, len(buffer) - len(data) - 1)
            )
        yield bytes(buffer[: line_end.end()] if line_end else buffer)

    def lines(self) -> Iterator[list[bytes]]:
        """Yield this split's lines in batches, skipping the leading line if it belongs to a previous split."""
        chunks = self._texts()
        first_chunk = next(chunks)
        yield (
            first_chunk.splitlines()[1:]
            if self._first
            else first_chunk.removeprefix(_BYTE_ORDER_MARK).splitlines()
        )
        yield from map(bytes.splitlines, chunks)


def _scan_splits(splits: DataFrame) -> DataFrame:
    """Add each split's ``first`` and ``following`` member offsets and ``n_lines``; all null if it is unreadable."""
    result_type = pa.struct(
        {"first": pa.int64(), "following": pa.int64(), "n_lines": pa.int64()}
    )

    def scan_split(uri: str, start: int, end: int) -> tuple[int | None, ...]:
        with suppress(zlib.error, OSError, pa.ArrowException), _open_file(uri) as file:
            first = start and _find_first_member(file, start)
            split = _Split(file, first, end)
            n_lines = sum(map(len, split.lines()))
            return first, split.following, n_lines
        return None, None, None

    @arrow_udf("first bigint, following bigint, n_lines bigint")
    def scan_split_udf(uris: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(scan_split, uris.to_pylist(), starts.to_pylist(), ends.to_pylist()),
            result_type,
        )

    return splits.select("*", inline(array(scan_split_udf("uri", "start", "end"))))


def _read_numbered_lines(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in splits for row in batch.to_pylist()):
        line_offset = split["lines_before"]
        with _open_file(split["uri"]) as file:
            for lines in filter(
                None, _Split(file, split["first"], split["end"]).lines()
            ):
                file_ids, line_numbers = (
                    np.full(len(lines), split["file_id"]),
                    np.arange(len(lines)) + line_offset + 1,
                )
                yield pa.record_batch(
                    {
                        "file_id": file_ids,
                        "line_no": line_numbers,
                        "line": pa.array(lines, pa.binary()),
                    }
                )
                line_offset += len(lines)


def split_block_gzip(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> SplitFiles:
    """Read the splittable files in parallel, given a listing with a ``file_id``, ``uri`` and ``length`` per file.

    Lines end at LF, CR or CRLF and are numbered from 1, matching Spark's own reading of the file. Collecting the file
    IDs is safe because Spark's file listing already holds at least as many entries on the driver.
    """
    start_offsets = explode(
        sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes))
    )
    splits = files_df.select("file_id", "uri", start_offsets.alias("start")).withColumn(
        "end", col("start") + split_bytes
    )
    # Pack small splits into one task, since task startup costs more than decompressing a few members.
    num_splits = splits.count()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(
        max(num_splits * split_bytes / (2 * parallelism), MAX_MEMBER_BYTES), SPLIT_BYTES
    )
    num_tasks = max(1, ceil(num_splits / max(1, task_bytes // split_bytes)))
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("start")
    valid_splits = (
        staged(_scan_splits(splits.repartition(num_tasks)))
        .withColumn(
            "joins_up", col("first") == lag("following", 1, 0).over(ordered_window)
        )
        .withColumn(
            "lines_before", F.sum("n_lines").over(ordered_window) - col("n_lines")
        )
        .withColumn("is_sound", expr("bool_and(joins_up IS TRUE)").over(file_window))
        .filter("is_sound")
    )
    lines = valid_splits.repartition(num_tasks).mapInArrow(
        _read_numbered_lines, "file_id bigint, line_no bigint, line binary"
    )
    return SplitFiles(
        [
            row.file_id
            for row in valid_splits.filter("start = 0").select("file_id").collect()
        ],
        lines,
    )
