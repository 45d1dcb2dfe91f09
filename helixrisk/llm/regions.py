"""Partition a label's vectors into overlapping quantile ranges of their projections, so collision counting is local.

A *cut* splits a projection axis into two overlapping ranges: the lowest and the highest 52.5% of the vectors. A
*region* selects one of the two ranges on each of several axes. Quantiles adapt to the data distribution, so regions
stay balanced even when all vectors share a direction. A near-duplicate pair can still be separated, so each label is
partitioned in several independent *passes*.

A vector's *sides* in a pass are two bit masks: the axes on which it lies only in the low range, and those on which it
lies only in the high range.
"""

import math

import numpy as np

from helixrisk.llm.collisions import CollisionSearchConfig

RANGE_SHARE = 0.525
MAX_CUTS = 30
MAX_PASSES = 1024
REGION_BITS = 32
# Ranges for an unpartitioned label: a single pass with no cuts.
NO_CUTS = np.empty((1, 2, 0))

_NUM_PARTNERS = 32
_Z_SCORES = np.linspace(0, 9, 901)
_TAIL_PROBABILITIES = np.array([math.erfc(z / math.sqrt(2)) / 2 for z in _Z_SCORES])


def _outside_overlap_masks(projections: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    return np.stack([projections < overlap[0], projections > overlap[1]])


def plan_ranges(
    sample: np.ndarray, rows: int, config: CollisionSearchConfig
) -> np.ndarray:
    """Return each cut's overlap bounds per pass, given a unit-normalized ``sample`` of a label with ``rows`` vectors.

    For each number of cuts, passes are added until the mean probability that a sampled vector misses a neighbour at the
    similarity threshold is at most half the configured miss rate. The number of cuts that replicates a vector to the
    fewest tasks is chosen. No cuts are made if the label spans only a few blocks, or is so tightly clustered that every
    cut would separate near-duplicate pairs.
    """
    best_ranges = NO_CUTS
    best_cost = 1 + rows / config.block_rows
    overlaps = []
    costs = np.zeros(MAX_CUTS)
    miss_probs = np.ones((len(sample), MAX_CUTS))
    while len(overlaps) < MAX_PASSES and len(
        viable_indices := np.flatnonzero(costs < best_cost)
    ):
        n_cuts = viable_indices[-1] + 1
        projections = config.project(sample, 1 + len(overlaps), n_cuts)
        overlaps.append(
            np.quantile(projections, [1 - RANGE_SHARE, RANGE_SHARE], axis=0)
        )
        outside = _outside_overlap_masks(projections, overlaps[-1])
        margins = np.select(
            outside,
            [overlaps[-1][1] - projections, projections - overlaps[-1][0]],
            np.inf,
        )
        same_region_probs = np.cumprod(
            1 - np.interp(margins / config.gap, _Z_SCORES, _TAIL_PROBABILITIES), axis=1
        )
        miss_probs = miss_probs[:, :n_cuts] * (1 - same_region_probs)

        # A vector is replicated to each of its regions, and again for each block of other vectors in that region.
        shared_ranges = (
            (~outside & np.roll(~outside, shift, axis=1)).sum(axis=0)
            for shift in range(1 + _NUM_PARTNERS)
        )
        own_regions, *shared_regions = (
            np.cumprod(counts, axis=1).mean(axis=0) for counts in shared_ranges
        )
        costs = (
            costs[:n_cuts]
            + own_regions
            + np.mean(shared_regions, axis=0) * rows / config.block_rows
        )
        feasible_costs = np.where(
            miss_probs.mean(axis=0) <= config.miss_rate / 2, costs, np.inf
        )
        if feasible_costs.min() < best_cost:
            best_ranges = np.stack(
                [overlap[:, : feasible_costs.argmin() + 1] for overlap in overlaps]
            )
            best_cost = feasible_costs.min()
    return best_ranges


def sides(
    unit_vectors: np.ndarray, ranges: np.ndarray, config: CollisionSearchConfig
) -> np.ndarray:
    """Return the low-side and high-side bit masks for each vector and pass."""
    n_passes, _, n_cuts = ranges.shape
    outside = [
        _outside_overlap_masks(config.project(unit_vectors, 1 + i, n_cuts), ranges[i])
        for i in range(n_passes)
    ]
    masks = np.array(outside) @ (1 << np.arange(n_cuts))
    return np.ascontiguousarray(masks.transpose(2, 0, 1), np.uint32)


def pack_sides(masks: np.ndarray, n_cuts: int) -> np.ndarray:
    """Pack the side masks of each vector and pass into one byte per four cuts, with one nibble from each mask."""
    nibbles = masks[..., None] >> np.arange(0, max(1, n_cuts), 4) & 15
    return (nibbles[:, :, 0] << 4 | nibbles[:, :, 1]).astype(np.uint8)


def unpack_sides(packed: np.ndarray) -> np.ndarray:
    """Restore the side masks packed by :func:`pack_sides`."""
    return np.stack([packed >> 4, packed & 15], axis=2) @ (
        1 << 4 * np.arange(packed.shape[2], dtype=np.uint32)
    )


def regions(masks: np.ndarray, n_cuts: int) -> tuple[np.ndarray, np.ndarray]:
    """Expand side masks into a flat array of region ids and per-vector offsets into that array.

    A region id has a bit set for each axis on which it takes the high range, with the pass index in the upper bits.
    """
    n_vectors, n_passes, _ = masks.shape
    region_ids = (np.arange(n_passes) << REGION_BITS | masks[:, :, 1]).ravel()
    one_sided = (masks[:, :, 0] | masks[:, :, 1]).ravel()
    source_idx = np.arange(n_vectors * n_passes)
    for cut in range(n_cuts):
        in_overlap = np.flatnonzero(one_sided[source_idx] >> cut & 1 == 0)
        region_ids = np.append(region_ids, region_ids[in_overlap] | 1 << cut)
        source_idx = np.append(source_idx, source_idx[in_overlap])
    order = np.argsort(source_idx, kind="stable")
    return region_ids[order], np.searchsorted(
        source_idx[order], np.arange(n_vectors + 1) * n_passes
    )


def first_shared_region_mask(
    left: np.ndarray, right: np.ndarray, region: int
) -> np.ndarray:
    """Return a mask of the vector pairs that share no region earlier than ``region``.

    ``left`` and ``right`` are the side masks of two sets of vectors in the region, up to and including its pass.
    """
    is_first = (left[:, -1, 1, None] | right[:, -1, 1]) == region % (1 << REGION_BITS)
    for earlier_pass in range(region >> REGION_BITS):
        if is_first.any():
            low = left[:, earlier_pass, :1]
            high = left[:, earlier_pass, 1:]
            is_first &= (
                low & right[:, earlier_pass, 1] | high & right[:, earlier_pass, 0]
            ) > 0
    return is_first
