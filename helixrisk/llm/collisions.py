"""Query-aware LSH collision counting on sorted random projections (Huang et al., 2015), run within a single task.

A vector's *sketch* holds its 4-bit bin index on each of many random projections. Another vector *collides* with it on a
projection if it falls in a window centred on that bin. Similar vectors collide on nearly all projections, so a pair is
a *candidate* only if it reaches a minimum collision count derived from the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bins per projection. Bin indices wrap around, which can only add collisions.
NUM_BINS = 16
# Bins on either side of a window's centre bin. This reaches two standard deviations of the projected distance between
# a pair at the threshold.
WINDOW_RADIUS_BINS = 1
BIN_WIDTH_STDDEVS = 2 / (WINDOW_RADIUS_BINS + 0.5)

# Query and stored sketches are compared in batches of this size, so that the counters fit in the CPU cache.
_ROWS_PER_BATCH = 768


def _expected_normal_excess(n_stddevs: float) -> float:
    """Return ``E[max(|Z| - n_stddevs, 0)]`` for a standard normal ``Z``."""
    return math.sqrt(2 / math.pi) * math.exp(
        -(n_stddevs**2) / 2
    ) - n_stddevs * math.erfc(n_stddevs / math.sqrt(2))


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Collision search settings. ``miss_rate`` is the false negative rate for pairs exactly at ``threshold``.

    More similar pairs are missed less often. Half of the rate is budgeted for collision counting and half for
    partitioning large labels into regions. Each task compares two blocks of at most ``block_rows`` vectors.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    projections: int = 96
    block_rows: int = 8192
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and min(self.projections, self.block_rows) >= 1
        ):
            raise ValueError(
                "The threshold and miss rate must lie between 0 and 1, and the two sizes be positive."
            )

    @property
    def gap(self) -> float:
        """The standard deviation of the projected difference between two unit vectors at the threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The largest collision count that a pair at the threshold misses with probability <= ``miss_rate / 2``."""
        inner_excess, outer_excess = (
            _expected_normal_excess(radius * BIN_WIDTH_STDDEVS)
            for radius in (WINDOW_RADIUS_BINS, WINDOW_RADIUS_BINS + 1)
        )
        n_projections = self.projections
        p_collision = 1 - (inner_excess - outer_excess) / BIN_WIDTH_STDDEVS
        binomial_cdf = accumulate(
            math.comb(n_projections, n)
            * p_collision**n
            * (1 - p_collision) ** (n_projections - n)
            for n in range(n_projections)
        )
        return sum(probability <= self.miss_rate / 2 for probability in binomial_cdf)

    def project(
        self, unit_vectors: np.ndarray, family: int, n_projections: int
    ) -> np.ndarray:
        """Project onto a family's first ``n_projections`` Gaussian directions, which are the same in every task."""
        return (
            unit_vectors
            @ np.random.default_rng([self.seed, family])
            .standard_normal((n_projections, unit_vectors.shape[1]))
            .T
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bin index on every projection."""
        bins = np.floor(
            self.project(unit_vectors, 0, self.projections)
            / (BIN_WIDTH_STDDEVS * self.gap)
        )
        return (bins % NUM_BINS).astype(np.uint8)


def pack_sketches(sketches: np.ndarray) -> np.ndarray:
    """Pack sketches at two bin indices per byte."""
    padded = np.pad(sketches, [(0, 0), (0, sketches.shape[1] % 2)])
    return padded[:, ::2] * NUM_BINS + padded[:, 1::2]


def unpack_sketches(packed: np.ndarray, n_projections: int) -> np.ndarray:
    """Unpack sketches produced by :func:`pack_sketches`."""
    return np.stack(np.divmod(packed, NUM_BINS), axis=2).reshape(len(packed), -1)[
        :, :n_projections
    ]


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact and avoids over/underflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64, copy=False),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled = rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_window_bitsets(stored: np.ndarray) -> np.ndarray:
    """Build a bitset per projection and bin, marking the ``stored`` sketches in the window centred on that bin.

    Each projection is counting-sorted into bins. A window is then the difference between the prefix sets at its edges.
    """
    row_indices = np.arange(len(stored))[:, None]
    projection_indices = np.arange(stored.shape[1])
    bin_bitsets = np.zeros(
        (len(projection_indices), NUM_BINS, -(-len(stored) // 64)), np.uint64
    )
    word_indices = (projection_indices * NUM_BINS + stored) * bin_bitsets.shape[
        2
    ] + row_indices // 64
    np.add.at(
        bin_bitsets.ravel(),
        word_indices.ravel(),
        np.repeat(
            np.uint64(1) << (row_indices % 64).astype(np.uint64),
            len(projection_indices),
        ),
    )
    wrapped = bin_bitsets.take(
        range(-WINDOW_RADIUS_BINS - 1, NUM_BINS + WINDOW_RADIUS_BINS),
        axis=1,
        mode="wrap",
    )
    prefix_xor = np.bitwise_xor.accumulate(wrapped, axis=1)
    return prefix_xor[:, -NUM_BINS:] ^ prefix_xor[:, :NUM_BINS]


def _carry_save_add(
    bitsets: Iterator[np.ndarray], sum_bits: np.ndarray
) -> Iterator[np.ndarray]:
    """Add ``bitsets`` into ``sum_bits`` two at a time and yield the carries. The inputs are modified in place."""
    for first in bitsets:
        second = next(bitsets, np.uint64(0))
        carry = first & second
        first ^= second
        carry |= first & sum_bits
        sum_bits ^= first
        yield carry


def _bits_with_min_count(
    bitsets: Iterator[np.ndarray], min_count: int, mask: np.ndarray
) -> np.ndarray:
    """Return the bits of ``mask`` that are set in at least ``min_count`` of ``bitsets``.

    These are the positions where a bit-sliced counter initialized to ``-min_count`` overflows.
    """
    if not min_count:
        return mask
    for bit_index in range(min_count.bit_length()):
        bitsets = _carry_save_add(
            bitsets, mask * np.uint64(-min_count >> bit_index & 1)
        )
    return reduce(np.bitwise_or, bitsets)


def iter_candidate_pairs(
    queries: np.ndarray, stored: np.ndarray | None, min_collisions: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded-size batches of query indices, stored indices and a boolean matrix marking the candidate pairs.

    If ``stored`` is None, this is a self-join in which each query is compared with the queries after it.
    """
    query_bins = queries.T.astype(np.intp, order="C")
    targets = queries if stored is None else stored
    for target_start in range(0, len(targets), _ROWS_PER_BATCH):
        windows = _build_window_bitsets(
            targets[target_start : target_start + _ROWS_PER_BATCH]
        )
        target_mask = np.bitwise_or.reduce(windows[0])
        for query_start in range(
            0, target_start + 1 if stored is None else len(queries), _ROWS_PER_BATCH
        ):
            batch_bins = query_bins[:, query_start : query_start + _ROWS_PER_BATCH]
            collisions = (
                bitsets.take(bins, axis=0)
                for bitsets, bins in zip(windows, batch_bins, strict=True)
            )
            candidate_bits = _bits_with_min_count(
                collisions,
                min_collisions,
                np.tile(target_mask, (batch_bins.shape[1], 1)),
            )
            query_indices = np.flatnonzero(candidate_bits.any(axis=1))
            is_candidate = np.unpackbits(
                candidate_bits[query_indices].view(np.uint8), axis=1, bitorder="little"
            ).view(bool)
            if stored is None and query_start == target_start:
                is_candidate &= query_indices[:, None] < np.arange(
                    is_candidate.shape[1]
                )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if row_mask.any():
                yield query_start + query_indices[
                    row_mask
                ], target_start + np.flatnonzero(column_mask), is_candidate[row_mask][
                    :, column_mask
                ]
