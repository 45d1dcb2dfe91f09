"""Multi-pattern byte string search (Wu and Manber, 1994).

A cursor reads the block of bytes just before it. The *shift table* gives the minimum distance from that block to the
end of any pattern, and the cursor advances by that amount. When the shift is zero, a hash of the full suffix selects a
bucket of patterns. Templated text gives thousands of patterns the same suffix, so buckets are not scanned linearly: for
each pattern length in the bucket, a hash of the prefix selects a candidate, which is then verified against the text.

A shift cannot exceed the length of the shortest pattern, so patterns are grouped into length classes and a short
pattern only slows down its own class. The scan is vectorized over many cursors, each covering one stripe of the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from helixrisk.llm.texts import flatten_binary_array

# Maps the minimum pattern length of each length class to its block size in bytes.
BLOCK_BYTES = {1: 1, 3: 2, 8: 4, 16: 6, 32: 8}
STRIPE_BYTES = 512

_SLOTS_PER_BLOCK = 8
_MAX_TABLE_BITS = 25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _ByteBuffer:
    """A byte buffer that supports reading up to eight bytes as one integer at any offset."""

    def __init__(self, content: bytes):
        self.content = content
        self._ending_at = np.ndarray(
            len(content) + 1, "<u8", bytes(8) + content, strides=(1,)
        )

    def before(self, ends: np.ndarray, sizes: int | np.ndarray) -> np.ndarray:
        return self._ending_at[ends] >> np.uint64(64 - 8 * sizes)

    def hashes(
        self, starts: np.ndarray, ends: np.ndarray, seeds: int | np.ndarray = 0
    ) -> np.ndarray:
        hashes = np.full(len(ends), seeds, np.uint64)
        active = np.arange(len(ends))
        offset = 0
        while len(active := active[ends[active] - offset > starts[active]]):
            words = self.before(
                ends[active] - offset,
                np.minimum(8, ends[active] - offset - starts[active]),
            )
            hashes[active] = (
                hashes[active] ^ hashes[active] >> np.uint64(32) ^ words
            ) * _HASH_MULTIPLIER
            offset += 8
        return hashes


def _iter_table_matches(
    table: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of ``keys`` and of equal entries in the sorted ``table``, one match per key per iteration."""
    active, (entries, limits) = np.arange(len(keys)), (
        np.searchsorted(table, keys, side) for side in ("left", "right")
    )
    while len(active := active[entries[active] < limits[active]]):
        yield active, entries[active]
        entries[active] += 1


class _LengthClass:
    """Shift and hash tables for the patterns in ``pattern_ids``, built from the last ``size`` bytes of each."""

    def __init__(
        self,
        patterns: _ByteBuffer,
        offsets: np.ndarray,
        pattern_ids: np.ndarray,
        size: int,
    ):
        starts = offsets[pattern_ids]
        ends = offsets[pattern_ids + 1]
        self._size, self._block = size, BLOCK_BYTES[size]
        max_shift = size - self._block + 1
        self._bits = min(
            _MAX_TABLE_BITS,
            (len(pattern_ids) * max_shift * _SLOTS_PER_BLOCK).bit_length(),
        )
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(patterns, ends - shift)] = shift

        suffix_hashes = patterns.hashes(ends - size, ends)
        lengths = ends - starts
        order = np.lexsort([lengths, suffix_hashes])
        distinct = order[
            np.append(
                True,
                (np.diff(suffix_hashes[order]) != 0) | (np.diff(lengths[order]) != 0),
            )
        ]
        self._suffixes = suffix_hashes[distinct]
        self._bucket_lengths = lengths[distinct]

        full_hashes = patterns.hashes(starts, ends - size, suffix_hashes)
        order = np.argsort(full_hashes)
        self._wholes = full_hashes[order]
        self._members = pattern_ids[order]
        self._lengths = lengths[order]

    def _slots(self, text: _ByteBuffer, ends: np.ndarray) -> np.ndarray:
        return (
            text.before(ends, self._block) * _HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def steps(self, text: _ByteBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cursor positions and their shift values at each step of the scan."""
        cursors = np.arange(self._size, len(text.content) + 1, STRIPE_BYTES)
        limits = np.minimum(cursors + STRIPE_BYTES, len(text.content) + 1)
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            yield cursors, shifts
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]

    def candidates(self, text: _ByteBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and pattern ids of candidate matches, one pattern length per bucket at a time."""
        candidate_ends = np.concatenate(
            [
                np.empty(0, np.int64),
                *(cursors[shifts == 0] for cursors, shifts in self.steps(text)),
            ]
        )
        suffix_hashes = text.hashes(candidate_ends - self._size, candidate_ends)
        for indices, entries in _iter_table_matches(self._suffixes, suffix_hashes):
            ends = candidate_ends[indices]
            lengths = self._bucket_lengths[entries]
            starts = ends - lengths
            for hits, hit_entries in _iter_table_matches(
                self._wholes,
                text.hashes(starts.clip(0), ends - self._size, suffix_hashes[indices]),
            ):
                is_valid = (starts[hits] >= 0) & (
                    lengths[hits] == self._lengths[hit_entries]
                )
                yield starts[hits[is_valid]], self._members[hit_entries[is_valid]]


class WuManber:
    """A matcher for a binary array of patterns, identified by zero-based index. Empty patterns never match."""

    def __init__(self, patterns: pa.Array):
        data, self._offsets = flatten_binary_array(patterns)
        self._patterns = _ByteBuffer(data.tobytes())
        self.lengths = np.diff(self._offsets)
        class_ids = np.searchsorted(list(BLOCK_BYTES), self.lengths, "right")
        self._classes = [
            _LengthClass(
                self._patterns,
                self._offsets,
                np.flatnonzero(class_ids == class_id),
                size,
            )
            for class_id, size in enumerate(BLOCK_BYTES, 1)
            if class_id in class_ids
        ]

    def occurrences(self, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match in ``content``, including overlaps, in any order."""
        text = _ByteBuffer(content)
        pattern_bytes = self._patterns.content
        matches = [np.empty((2, 0), np.int64)]
        for starts, pattern_ids in (
            batch
            for length_class in self._classes
            for batch in length_class.candidates(text)
        ):
            candidates = np.column_stack(
                [starts, self._offsets[pattern_ids], self._offsets[pattern_ids + 1]]
            ).tolist()
            is_match = np.fromiter(
                (
                    content.startswith(pattern_bytes[low:high], start)
                    for start, low, high in candidates
                ),
                bool,
            )
            matches.append(np.stack([starts[is_match], pattern_ids[is_match]]))
        return tuple(np.concatenate(matches, axis=1))

    def inspected_share(self, content: bytes) -> float:
        """Return the positions inspected per byte of ``content``, which approaches 1 as the shift tables saturate."""
        text = _ByteBuffer(content)
        return sum(
            len(cursors)
            for length_class in self._classes
            for cursors, _ in length_class.steps(text)
        ) / max(1, len(content))
