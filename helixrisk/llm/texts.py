"""Helpers for processing full texts on executors: as bytes, bounded-size segments, and arrays of code points."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from helixrisk.llm.workers import limit_arrow_batch_size

SEGMENT_BYTES = 1 << 16

_WHITESPACE_PATTERN = re.compile(rb"\s")


def text_bytes(df: DataFrame, column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes (empty for null) for a UDF, and limit the session's Arrow batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return coalesce(col(column).cast("binary"), lit(b""))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and its offsets: the start of each value, then the end of the last."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_binary_array`; ``offsets`` count elements of ``data``, which is not copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_segments(text: bytes) -> Iterator[bytes]:
    """Split ``text`` at whitespace into segments of about :data:`SEGMENT_BYTES`; an empty text yields one segment."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + SEGMENT_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


class LetterBlock(NamedTuple):
    """A batch of segments as lowercased code points, with 0 for non-letters and as padding around each segment."""

    rows: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray


def _build_letter_block(rows: list[int], segments: list[str]) -> LetterBlock:
    codes = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
    lowercase_table = np.zeros(max(codes.max(), 127) + 1, np.uint32)
    for code in [
        *range(128),
        *np.flatnonzero(np.bincount(codes[codes > 127])).tolist(),
    ]:
        if chr(code).isalpha():
            lowercase_table[code] = ord(chr(code).lower()[0])
    return LetterBlock(
        np.array(rows), np.cumsum([0, *map(len, segments)]), lowercase_table.take(codes)
    )


def iter_letter_blocks(texts: Iterable[bytes]) -> Iterator[LetterBlock]:
    """Yield the letters of ``texts`` in order, in blocks that fit the CPU cache; ``rows`` holds the text indices."""
    rows, segments, block_size = [], [], 0
    for row, text in enumerate(texts):
        for segment in iter_segments(text):
            rows.append(row)
            segments.append(f" {segment.decode(errors='replace')} ")
            block_size += len(segments[-1])
            if block_size >= SEGMENT_BYTES:
                yield _build_letter_block(rows, segments)
                rows, segments, block_size = [], [], 0
    if rows:
        yield _build_letter_block(rows, segments)
