"""Substring deduplication using difference-cover anchors (Burkhardt and Karkkainen, 2003).

A *difference cover* modulo a period is a small set of remainders such that any two positions can be shifted into it by
the same offset, smaller than the period. Two occurrences of a word window therefore contain the same shorter *anchor*
at cover positions, and only those positions are hashed: 4 of every 13 for 20-word windows.

1. Anchors are shuffled by hash, and those that occur more than once are marked.
2. Each marked anchor is extended to the full windows that contain it. These are shuffled by hash, and all but the
   earliest occurrence of each are marked. Pairs of occurrences are never materialized.
3. The words covered by marked windows are removed from the texts.

Texts are shuffled once, by document, and steps 2 and 3 share that shuffle.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from helixrisk.llm.ranges import HIGHEST
from helixrisk.llm.rows import nest_row, unnest_row, with_struct_fields
from helixrisk.llm.sightings import (
    DOCUMENT,
    MIXER,
    SIGHTING,
    marked_starts,
    find_repeated_occurrences,
)
from helixrisk.llm.texts import iter_segments, text_bytes
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import first_per_key

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would repeat by chance in ordinary prose.
MIN_ANCHOR_WORDS = 8
TEXT_BYTES_PER_BUCKET = 8 << 20
MAX_SEARCHED_COPIES = 100


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask over ``size`` positions of those covered by an interval of ``length`` from any of ``starts``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + length, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class AnchorScheme:
    """The sparsest difference cover whose anchors are still long enough for windows of ``window`` words."""

    window: int

    @cached_property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, self.window + 1 - MIN_ANCHOR_WORDS)
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def anchor_starts(self, n_words: int) -> np.ndarray:
        """Return the cover positions in a text of ``n_words`` words; empty if the text is shorter than a window."""
        end = n_words - self.anchor + 1 if n_words >= self.window else 0
        starts = np.add.outer(
            np.arange(0, end, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        return starts[starts < end]

    def window_starts(self, n_words: int, anchors: np.ndarray) -> np.ndarray:
        """Return the start positions of all windows that contain one of the ``anchors``."""
        contains_anchor = _coverage_mask(anchors, self.period, n_words + self.period)[
            self.period - 1 :
        ]
        return np.flatnonzero(contains_anchor[: max(0, n_words - self.window + 1)])


def _word_hashes(text: bytes) -> bytes:
    return b"".join(
        b"".join(map(xxh3_128_digest, segment.split()))
        for segment in iter_segments(text)
    )


def _extract_occurrences(
    batch: pa.RecordBatch, anchoring: AnchorScheme, buckets: int
) -> np.ndarray:
    """Hash the anchors in a batch of documents or, if the batch has anchor ``marks``, the windows containing them."""
    word_hashes = [
        _word_hashes(text or b"")
        for text in batch["row"].field("text").cast(pa.binary()).to_pylist()
    ]
    word_counts = [len(hashes) // 16 for hashes in word_hashes]
    is_window_pass = "marks" in batch.schema.names
    if is_window_pass:
        starts = list(
            map(
                anchoring.window_starts,
                word_counts,
                map(marked_starts, batch["marks"].to_pylist()),
            )
        )
    else:
        starts = list(map(anchoring.anchor_starts, word_counts))
    row_indices = np.repeat(np.arange(len(batch)), list(map(len, starts)))
    occurrences = np.empty(len(row_indices), SIGHTING)
    occurrences["start"] = np.concatenate(starts)
    for name in DOCUMENT:
        occurrences[name] = batch[name].to_numpy()[row_indices]

    hash_lanes = np.frombuffer(b"".join(word_hashes), np.uint64).reshape(-1, 2)
    word_indices = np.cumsum([0, *word_counts])[row_indices] + occurrences["start"]
    hash_state = np.zeros((len(row_indices), 2), np.uint64)
    for offset in range(anchoring.window if is_window_pass else anchoring.anchor):
        hash_state ^= hash_lanes[offset:].take(word_indices, axis=0)
        hash_state *= MIXER
        hash_state ^= hash_state >> 29
    # An anchor collision only causes an unnecessary extension, so a 32-bit key is enough for anchors.
    occurrences["key"] = hash_state[:, 0] if is_window_pass else hash_state[:, 0] >> 32
    occurrences["bucket"] = hash_state[:, 1] % buckets
    return occurrences


def _remove_marked_windows(text: bytes, marks: bytes | None, window: int) -> dict:
    """Count a text's words and remove those covered by marked windows; ``kept`` is None if the text is unchanged."""
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    if not marks:
        return {
            "kept": None,
            "n_words": len(word_starts),
            "n_removed": 0,
            "removed_spans": [],
        }
    is_removed = _coverage_mask(marked_starts(marks), window, len(word_starts))
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    offsets = [0, *np.append(word_starts, len(text))[span_bounds].tolist(), len(text)]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )
    return {
        "kept": cleaned_text.rstrip() if is_removed[-1] else cleaned_text,
        "n_words": len(word_starts),
        "n_removed": int(is_removed.sum()),
        "removed_spans": [
            {"start": start, "end": end}
            for start, end in span_bounds.reshape(-1, 2).tolist()
        ],
    }


def _add_document_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the nested rows with sort keys ``document`` and ``variant``, the rows to search, and total text bytes."""
    document = coalesce(col("doc_id").cast("bigint"), lit(HIGHEST))
    text_hash = xxhash64("text")
    id_stats_df = docs.groupBy(document.alias("document")).agg(
        F.sum(octet_length("text")).alias("size"),
        count("*").alias("rows"),
        (F.min(text_hash) != F.max(text_hash)).alias("shared"),
    )
    total_bytes, max_rows_per_id, has_shared_ids = id_stats_df.agg(
        F.sum("size"), F.max("rows"), bool_or("shared")
    ).first()
    # If every id identifies a single text, a constant variant saves eight bytes per occurrence.
    keyed_df = nest_row(
        docs,
        document=document,
        variant=text_hash if has_shared_ids else lit(0).cast("bigint"),
    )
    # All copies of a duplicate row send the same marks to one task, so a hot key justifies a shuffle to deduplicate.
    search_df = (
        first_per_key(keyed_df, DOCUMENT, ["document"])
        if (max_rows_per_id or 0) > MAX_SEARCHED_COPIES
        else keyed_df
    )
    return keyed_df, search_df, total_bytes or 0


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove from ``text`` every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document; windows are evaluated on the input.
    Words are split on ASCII whitespace and compared without normalization, using a hash whose false match probability
    per window is below 2^-42. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (word positions, end exclusive).

    A span is removed with its trailing whitespace, or its leading whitespace at the end of the text; everything else is
    preserved byte for byte. Null texts stay null, short and empty texts are unchanged, and a fully removed text becomes
    empty. Null ids sort last, and different texts with the same id are ordered by hash. Exact duplicate rows count as
    one document, and each copy gets the same result. Every row is returned with its other columns; empty input gives
    empty output. Output columns overwrite input columns of the same name.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    keyed_df, search_df, total_bytes = _add_document_keys(docs)
    buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / text_bytes_per_bucket),
    )
    extract_occurrences = partial(
        _extract_occurrences, anchoring=AnchorScheme(window), buckets=buckets
    )

    texts_df = search_df.select(*DOCUMENT, struct("row.text").alias("row"))
    anchors_df = find_repeated_occurrences(
        texts_df, extract_occurrences, buckets, mark_earliest=True
    )
    # Both joins take full rows so that Spark can reuse one shuffle for them.
    windows_df = find_repeated_occurrences(
        skew_safe_join(search_df, anchors_df, DOCUMENT),
        extract_occurrences,
        buckets,
        mark_earliest=False,
    )
    marked_df = skew_safe_join(keyed_df, windows_df, DOCUMENT, "left")

    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    result_type = pa.struct(
        {
            "kept": pa.binary(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed_spans": spans_type,
        }
    )

    @arrow_udf(
        "kept binary, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    )
    def remove_windows_udf(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    partial(_remove_marked_windows, window=window),
                    texts.to_pylist(),
                    marks.to_pylist(),
                )
            ),
            result_type,
        )

    result_df = with_struct_fields(
        marked_df, remove_windows_udf(text_bytes(docs, "row.text"), "marks")
    )
    cleaned_row = col("row").withField(
        "text", coalesce(col("kept").cast("string"), "row.text")
    )
    stats_columns = {
        name: col(name) for name in ("n_words", "n_removed", "removed_spans")
    }
    return unnest_row(result_df.withColumn("row", cleaned_row), **stats_columns)
