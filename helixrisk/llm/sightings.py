"""Find repeated hashes across a corpus without creating a Spark row per hash.

An *occurrence* is a hash (``key`` and ``bucket``) together with its position in the corpus. Occurrences are shuffled in
packed blocks, one per batch and bucket. Each task deduplicates map-side and emits one occurrence per hash, so a passage
that appears in a third of all documents sends its reducer only about one record per task.

The bucket count grows with the corpus while the batch size is fixed, so at a few terabytes a block would hold a single
occurrence. Above :data:`MAX_FAN_OUT` buckets, a batch is therefore split only into bucket ranges, and further shuffles
regroup each range's blocks and split them into narrower ranges. One such stage scales to about 130 TB.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from helixrisk.llm.texts import build_binary_array

DOCUMENT = ["document", "variant"]
SIGHTING = np.dtype(
    [
        ("key", "<u8"),
        ("bucket", "<u4"),
        ("document", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
    ]
)
MAX_HELD_SIGHTINGS = 1 << 16
MAX_FAN_OUT = 1 << 12
MIXER = np.uint64(0x9E3779B97F4A7C15)

_BLOCKS = "bucket bigint, settled boolean, sightings binary"


def marked_starts(marks: bytes) -> np.ndarray:
    """Decode one document's ``marks`` into word positions."""
    return np.frombuffer(marks, SIGHTING["start"])


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in sorted ``columns`` that differ from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def _sort_occurrences(occurrences: np.ndarray, *fields: str) -> np.ndarray:
    return occurrences.take(
        np.lexsort([occurrences[field] for field in reversed(fields)])
    )


def _split_duplicates(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split occurrences into those with a unique key, the earliest of each remaining hash, and all later ones."""
    order = np.argsort(occurrences["key"])
    is_unique_sorted = _find_run_starts(occurrences["key"][order])
    is_unique_sorted[:-1] &= is_unique_sorted[1:]
    is_unique = np.empty(len(occurrences), bool)
    is_unique[order] = is_unique_sorted
    duplicates = _sort_occurrences(occurrences.compress(~is_unique), *SIGHTING.names)
    is_earliest = _find_run_starts(duplicates["key"], duplicates["bucket"])
    # Duplicate input rows count as one document, so a second occurrence at the same position is not a repeat.
    is_new_position = _find_run_starts(
        duplicates["document"], duplicates["variant"], duplicates["start"]
    )
    return (
        occurrences.compress(is_unique),
        duplicates.compress(is_earliest),
        duplicates.compress(is_new_position & ~is_earliest),
    )


def _serialize_occurrences(occurrences: np.ndarray) -> bytes:
    """Serialize occurrences by byte plane, so that shuffle compression eliminates the constant bytes."""
    return occurrences.view(np.uint8).reshape(-1, SIGHTING.itemsize).T.tobytes()


def _deserialize_occurrences(blocks: pa.ChunkedArray) -> np.ndarray:
    planes = [
        np.frombuffer(block, np.uint8).reshape(SIGHTING.itemsize, -1).T
        for block in [b"", *blocks.to_pylist()]
    ]
    records = np.empty((sum(map(len, planes)), SIGHTING.itemsize), np.uint8)
    return np.concatenate(planes, out=records).ravel().view(SIGHTING)


def _to_record_batch(
    buckets: list[int], is_resolved: bool, blocks: list[bytes]
) -> pa.RecordBatch:
    columns = [
        pa.array(buckets, pa.int64()),
        pa.repeat(is_resolved, len(blocks)),
        pa.array(blocks, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "settled", "sightings"])


def _build_unresolved_blocks(occurrences: np.ndarray, span: int) -> pa.RecordBatch:
    """Pack one block per range of ``span`` buckets, routed within the range by a salt independent of row order."""
    ordered = _sort_occurrences(occurrences, "bucket")
    range_ids = ordered["bucket"] // span
    range_starts = np.flatnonzero(_find_run_starts(range_ids))
    blocks = [
        _serialize_occurrences(ordered[start:end])
        for start, end in pairwise([*range_starts, len(ordered)])
    ]
    salt = (
        zlib.crc32(np.array([ordered["document"].sum(), ordered["start"].sum()])) % span
    )
    return _to_record_batch(
        [range_id * span + salt for range_id in range_ids[range_starts].tolist()],
        False,
        blocks,
    )


def _build_resolved_block(occurrences: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack occurrences already known to be marked. They need no hash and are routed through an arbitrary bucket."""
    ordered = _sort_occurrences(occurrences, "document", "start")
    ordered["key"] = ordered["bucket"] = 0
    block = _serialize_occurrences(ordered)
    return _to_record_batch([zlib.crc32(block) % buckets], True, [block])


def _build_document_blocks(
    occurrences: np.ndarray, buckets: int, span: int
) -> pa.RecordBatch:
    """Re-bucket marked occurrences by document key and pack them into blocks."""
    ordered = _sort_occurrences(occurrences, "document")
    ordered["key"] = 0
    ordered["bucket"] = (
        (ordered["document"] ^ ordered["variant"]).view(np.uint64) * MIXER >> 32
    ) % buckets
    return _build_unresolved_blocks(ordered, span)


def plan_bucket_spans(buckets: int) -> list[int]:
    """Return the buckets per block for each shuffle, down to one, using the fewest stages the fan-out limit allows."""
    n_stages = next(stages for stages in count(1) if buckets <= MAX_FAN_OUT**stages)
    fan_out = math.ceil(buckets ** (1 / n_stages))
    return [fan_out**stage for stage in reversed(range(n_stages))]


def _split_unresolved_blocks(blocks: DataFrame, span: int) -> DataFrame:
    """Split unresolved blocks into narrower ranges of ``span`` buckets; resolved blocks pass through unchanged."""

    def split_group(group: pa.Table) -> pa.Table:
        is_resolved = group["settled"].to_numpy()
        split_blocks = _build_unresolved_blocks(
            _deserialize_occurrences(group["sightings"].filter(~is_resolved)), span
        )
        return pa.concat_tables([pa.table(split_blocks), group.filter(is_resolved)])

    return blocks.groupBy("bucket").applyInArrow(split_group, _BLOCKS)


def _collect_marks(bucket: pa.Table) -> pa.Table:
    occurrences = _sort_occurrences(
        _deserialize_occurrences(bucket["sightings"]), *DOCUMENT
    )
    doc_offsets = np.flatnonzero(
        _find_run_starts(*(occurrences[name] for name in DOCUMENT))
    )
    marks = build_binary_array(
        occurrences["start"].copy(), np.append(doc_offsets, len(occurrences))
    )
    return pa.table(
        {name: occurrences[name][doc_offsets] for name in DOCUMENT} | {"marks": marks}
    )


def find_repeated_occurrences(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
    mark_earliest: bool,
) -> DataFrame:
    """Return, per document, the start positions (``marks``) of occurrences whose hash appears earlier in the corpus.

    ``extract_occurrences`` returns the occurrences in a batch of ``texts``. With ``mark_earliest``, the earliest
    occurrence of each repeated hash is marked as well.
    """
    span, *finer_spans = plan_bucket_spans(buckets)

    def select_marked(earliest: np.ndarray, later: np.ndarray) -> np.ndarray:
        return np.concatenate([earliest, later]) if mark_earliest else later

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = np.empty(0, SIGHTING)
        for batch in filter(len, batches):
            unique, earliest, later = _split_duplicates(extract_occurrences(batch))
            yield _build_unresolved_blocks(unique, span)
            *retained, superseded = _split_duplicates(
                np.concatenate([buffered, earliest])
            )
            buffered = np.concatenate(retained)
            if len(
                resolved := np.concatenate([select_marked(earliest, later), superseded])
            ):
                yield _build_resolved_block(resolved, buckets)
            if len(buffered) > MAX_HELD_SIGHTINGS:
                yield _build_unresolved_blocks(buffered, span)
                buffered = buffered[:0]
        yield _build_unresolved_blocks(buffered, span)

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        is_resolved = bucket["settled"].to_numpy()
        _, earliest, later = _split_duplicates(
            _deserialize_occurrences(bucket["sightings"].filter(~is_resolved))
        )
        marked = np.concatenate(
            [
                select_marked(earliest, later),
                _deserialize_occurrences(bucket["sightings"].filter(is_resolved)),
            ]
        )
        return pa.table(_build_document_blocks(marked, buckets, span))

    # An occurrence's routing depends on its batch, so a retried task must see its rows in the same order.
    blocks_df = texts.sortWithinPartitions(DOCUMENT).mapInArrow(map_partition, _BLOCKS)
    by_hash = reduce(_split_unresolved_blocks, finer_spans, blocks_df).groupBy("bucket")
    by_document = reduce(
        _split_unresolved_blocks,
        finer_spans,
        by_hash.applyInArrow(reduce_bucket, _BLOCKS),
    ).groupBy("bucket")
    return by_document.applyInArrow(
        _collect_marks, "document bigint, variant bigint, marks binary"
    )
