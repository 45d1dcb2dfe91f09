"""Histogram-based gradient boosting, with about one pass over the data per tree.

Rows are cached as blocks of bin indices. In each pass, every task sums its residuals by node, feature and bin. Spark
merges these histograms and the final task selects the splits. The driver does this instead only for small fits, where a
second stage would take longer than the pass itself. Histogram size is independent of the row count.

A tree needs one pass per level, so consecutive trees are pipelined: they share passes, each one level behind the
previous tree. A tree's final splits and leaf values use the residuals of all earlier trees. Its upper splits are chosen
while a few of those are still growing, with a combined weight of at most :data:`MAX_LAG`. Sums use fixed-point
arithmetic and row sampling is determined by the row key, so the trees do not depend on the number of tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from helixrisk.errors import InvalidInputError
from helixrisk.models.cross_sums import EncodedColumn, cross_sums
from helixrisk.models.training_set import (
    MAX_SHARD_ROWS,
    as_matrix,
    sum_partitions,
    map_task_blocks,
)
from helixrisk.operators.examples import SEED
from helixrisk.operators.frames import rechunk_batches
from helixrisk.staging import shared_folder

BLOCK_ROWS = 1 << 16
# Task startup costs more than aggregating this many blocks, so smaller tasks are not worthwhile.
BLOCKS_PER_TASK = 3
MAX_LAG = 0.25
# Limits on task count and total size for collecting histograms to the driver, since that happens on every pass.
MAX_GATHERED_TASKS = 2
MAX_GATHERED_BYTES = 16 << 20
# Intervals, in trees, for refreshing the cached margins and for checkpointing to truncate their lineage.
TREES_PER_REFRESH = 12
TREES_PER_CHECKPOINT = 6 * TREES_PER_REFRESH

# Each residual is packed with a count of one into a 64-bit word, so a single addition accumulates both.
_COUNT_BITS = 17
_FIXED_POINT = 1 << 24

SplitMaskFn = Callable[[int, int], np.ndarray]
# Adds a level to each growing tree, given the completed trees not yet applied to the blocks' margins.
type Pass = Callable[[RDD, list[Tree], list[Tree]], list[Tree]]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``keep_best_stage`` fits all ``trees``, then truncates at the best validation AUC."""

    trees: int
    depth: int
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    keep_best_stage: bool = False
    bins: int = 256


class Split(NamedTuple):
    """A split of a node's ``rows``: bins of ``feature`` above ``cut`` go right. ``gain`` is the variance reduction."""

    feature: int
    cut: int
    rows: int = 0
    gain: float = 0.0


def _make_split_mask_fn(bins: np.ndarray) -> SplitMaskFn:
    """Map a feature and cut to a packed bitmask of the rows that go right. Memoized, since trees share most splits."""
    return cache(lambda feature, cut: np.packbits(bins[feature] > cut))


@dataclass(frozen=True)
class Tree:
    """A decision tree: the node splits of each level (None sends all rows left), plus leaf means and row counts."""

    number: int
    weight: float
    levels: tuple[list[Split | None], ...] = ()
    values: np.ndarray | None = None
    counts: np.ndarray | None = None

    def leaves(self, bins: np.ndarray, sides: SplitMaskFn | None = None) -> np.ndarray:
        """Return each row's leaf index, tracking node membership as bitmasks. ``bins`` has shape (features, rows)."""
        n_rows = bins.shape[1]
        sides = sides or _make_split_mask_fn(bins)
        node_ids = np.zeros(n_rows, np.min_scalar_type(1 << len(self.levels)))
        node_masks = np.full((1, ceil(n_rows / 8)), 0xFF, np.uint8)
        for level in self.levels:
            right_masks = np.zeros_like(node_masks)
            for node, split in enumerate(level):
                if split:
                    right_masks[node] = sides(split.feature, split.cut)
            right_masks &= node_masks
            node_ids += node_ids + np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=n_rows
            )
            if level is not self.levels[-1]:
                node_masks = np.hstack([node_masks ^ right_masks, right_masks]).reshape(
                    2 * len(level), node_masks.shape[1]
                )
        return node_ids


@dataclass(frozen=True)
class _Block:
    """A block of binned rows. ``signs`` holds labels as -1 or 1, ``margins`` the weighted sum of the applied trees."""

    keys: np.ndarray
    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray

    def after(
        self, trees: Sequence[Tree], sides: SplitMaskFn | None = None
    ) -> "_Block":
        sides = sides or _make_split_mask_fn(self.bins)
        updates = (
            (tree.weight * tree.values)
            .astype(np.float32)
            .take(tree.leaves(self.bins, sides))
            for tree in trees
        )
        return replace(self, margins=sum(updates, self.margins))


def _compute_bin_thresholds(
    rows: DataFrame, n_rows: int, bins: int
) -> list[np.ndarray]:
    """Return each feature's bin edges. As in MLlib, they are quantiles of a sample of about ``bins`` squared rows."""

    def compute_edges(group: pa.Table) -> pa.Table:
        values, counts = np.unique(
            group["value"].to_numpy().astype(np.float64), return_counts=True
        )
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > bins:
            quantile_indices = np.unique(
                counts.cumsum().searchsorted(np.arange(1, bins) * len(group) / bins)
            )
            midpoints = midpoints[
                np.unique(quantile_indices.clip(max=len(midpoints) - 1))
            ]
        return pa.table(
            {
                "feature": group["feature"][:1],
                "borders": pa.array([midpoints], pa.list_(pa.float64())),
            }
        )

    sample = rows.filter(pmod(xxhash64("key"), lit(n_rows)) < max(bins**2, 10_000))
    by_feature = sample.select(
        posexplode("features").alias("feature", "value")
    ).groupBy("feature")
    edge_rows = by_feature.applyInArrow(
        compute_edges, "feature int, borders array<double>"
    ).collect()
    return [np.array(row.borders) for row in sorted(edge_rows)]


def _bin_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def bin_numbers(matrix: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index for each feature and row: the number of thresholds below the value."""
    return np.array(
        list(map(np.searchsorted, thresholds, matrix.T)), _bin_dtype(thresholds)
    )


def margin_steps(
    trees: Sequence[Tree], thresholds: Sequence[np.ndarray], matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the margins of the rows in ``matrix``."""
    bins = bin_numbers(matrix, thresholds)
    sides = _make_split_mask_fn(bins)
    return (
        (tree.weight * tree.values).take(tree.leaves(bins, sides)) for tree in trees
    )


def _bin_features(rows: DataFrame, thresholds: Sequence[np.ndarray]) -> RDD:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, BLOCK_ROWS):
            arrays = {
                "keys": chunk["key"].to_numpy(),
                "bins": bin_numbers(
                    as_matrix(chunk["features"].combine_chunks()), thresholds
                ),
                "signs": (2 * chunk["label"].to_numpy() - 1).astype(np.int8),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def deserialize_block(row: Row) -> _Block:
        keys = np.frombuffer(row["keys"], np.uint32)
        signs = np.frombuffer(row.signs, np.int8)
        bins = np.frombuffer(row.bins, _bin_dtype(thresholds)).reshape(-1, len(keys))
        return _Block(keys, bins, signs, np.zeros(len(keys), np.float32))

    return rows.mapInArrow(
        serialize_blocks, "keys binary, bins binary, signs binary"
    ).rdd.map(deserialize_block)


@dataclass(frozen=True)
class _TreeGrower:
    """Builds histograms and selects splits. A histogram concatenates the bins of all features at offsets ``starts``."""

    settings: BoostingSettings
    starts: list[int]

    @property
    def histogram_bytes(self) -> int:
        """Upper bound on the size of a task's histograms: two 64-bit values per bin and node of a full tree."""
        return 16 * self.starts[-1] << self.settings.depth

    def histograms(
        self,
        blocks: Iterable[_Block],
        growing: Sequence[Tree],
        fresh: Sequence[Tree] = (),
    ) -> np.ndarray:
        """Return row counts and residual sums by bin and leaf of the ``growing`` trees, after applying ``fresh``."""
        leaf_counts = [1 << len(tree.levels) for tree in growing]
        multipliers = [
            np.random.default_rng([SEED, tree.number]).integers(
                1 << 32, dtype=np.uint32
            )
            for tree in growing
        ]
        total = np.zeros((2, sum(leaf_counts), self.starts[-1]), np.int64)
        for block in blocks:
            sides = _make_split_mask_fn(block.bins)
            margins = block.after(fresh, sides).margins
            # The first tree is fitted to the labels, all others to the negative gradient of the logistic loss.
            residuals = (
                2 * (block.signs - np.tanh(margins))
                if growing[0].number
                else block.signs
            )
            packed_residuals = np.rint(residuals * np.float32(_FIXED_POINT)).astype(
                np.int64
            )
            packed_residuals <<= _COUNT_BITS
            packed_residuals += 1
            leaves = list(
                map(partial(self._drawn_leaves, block, sides), growing, multipliers)
            )
            sums = cross_sums(
                leaves,
                list(map(EncodedColumn, block.bins, np.diff(self.starts).tolist())),
                packed_residuals,
            )
            packed_sums = np.vstack(
                [
                    tree_sums[-n_leaves:]
                    for tree_sums, n_leaves in zip(sums, leaf_counts, strict=True)
                ]
            )
            total[0] += packed_sums & ((1 << _COUNT_BITS) - 1)
            total[1] += packed_sums >> _COUNT_BITS
        return total.transpose(0, 2, 1)

    def _drawn_leaves(
        self, block: _Block, sides: SplitMaskFn, tree: Tree, multiplier: np.uint32
    ) -> EncodedColumn:
        """Return each row's leaf index. With row subsampling, unsampled rows go to an extra leaf at index 0."""
        leaves = tree.leaves(block.bins, sides)
        n_leaves = 1 << len(tree.levels)
        if self.settings.row_share >= 1:
            return EncodedColumn(leaves, n_leaves)
        is_sampled = block.keys * (multiplier | 1) < int(
            self.settings.row_share * (1 << 32)
        )
        return EncodedColumn((leaves + 1) * is_sampled.view(np.uint8), n_leaves + 1)

    def deepened(self, histograms: np.ndarray, growing: Sequence[Tree]) -> list[Tree]:
        """Return the ``growing`` trees, each extended by one level."""
        ends = np.cumsum([1 << len(tree.levels) for tree in growing])
        return list(
            map(self._with_level, growing, np.split(histograms, ends[:-1], axis=2))
        )

    def _with_level(self, tree: Tree, histogram: np.ndarray) -> Tree:
        left = np.concatenate(
            [
                histogram[:, start:end].cumsum(axis=1)
                for start, end in pairwise(self.starts)
            ],
            axis=1,
        )
        right = left[:, -1:] - left
        row_counts = left[0, -1]
        means = [
            sums / np.maximum(counts, 1) / _FIXED_POINT
            for counts, sums in (left, right)
        ]
        gains = (
            (means[0] - means[1]) ** 2
            * left[0]
            * right[0]
            / np.maximum(row_counts, 1.0) ** 2
        )

        n_features = len(self.starts) - 1
        nodes = np.arange(len(row_counts))
        features = np.repeat(np.arange(n_features), np.diff(self.starts))
        random_ranks = (
            np.random.default_rng([SEED, tree.number, len(row_counts)])
            .random((n_features, len(row_counts)))
            .argsort(axis=0)
        )
        gains *= (random_ranks < ceil(self.settings.feature_share * n_features))[
            features
        ]
        # The last bin (index -1) means no split, since it sends all rows left.
        best_bins = np.where(gains.max(axis=0) > 0, gains.argmax(axis=0), -1)
        best_splits = zip(
            best_bins.tolist(),
            features[best_bins].tolist(),
            row_counts.tolist(),
            gains[best_bins, nodes].tolist(),
            strict=True,
        )
        level = [
            Split(feature, index - self.starts[feature], *stats) if index >= 0 else None
            for index, feature, *stats in best_splits
        ]
        values, counts = (
            np.column_stack([side[best_bins, nodes] for side in sides]).ravel()
            for sides in (means, (left[0], right[0]))
        )
        return replace(tree, levels=(*tree.levels, level), values=values, counts=counts)


def _run_passes(
    settings: BoostingSettings, run_pass: Callable[[list[Tree], list[Tree]], list[Tree]]
) -> list[Tree]:
    """Grow all trees. ``run_pass`` takes the completed and the growing trees and adds a level to the growing ones."""
    completed, growing = [], []
    while len(completed) < settings.trees:
        tree_index = len(completed) + len(growing)
        if (
            tree_index < settings.trees
            and sum(tree.weight for tree in growing) <= MAX_LAG
        ):
            growing.append(
                Tree(tree_index, settings.learning_rate if tree_index else 1.0)
            )
        growing = run_pass(completed, growing)
        if len(growing[0].levels) >= settings.depth:
            completed.append(growing.pop(0))
    return completed


def _grow_in_single_task(block: _Block, grower: _TreeGrower) -> list[Tree]:
    """Run all passes in one task, since a single block has no histograms to merge across tasks."""
    n_applied = 0

    def run_pass(completed: list[Tree], growing: list[Tree]) -> list[Tree]:
        nonlocal block, n_applied
        block, n_applied = block.after(completed[n_applied:]), len(completed)
        return grower.deepened(grower.histograms([block], growing), growing)

    return _run_passes(grower.settings, run_pass)


def _serialize_trees(trees: Sequence[Tree]) -> list[tuple]:
    """Convert trees to plain tuples, so they can be sent to tasks without pickling their class definitions."""
    return [
        (
            tree.number,
            tree.weight,
            [[split and split[:2] for split in level] for level in tree.levels],
            tree.values,
        )
        for tree in trees
    ]


def _deserialize_trees(plain: Sequence[tuple]) -> list[Tree]:
    return [
        Tree(
            number,
            weight,
            tuple([split and Split(*split) for split in level] for level in levels),
            values,
        )
        for number, weight, levels, values in plain
    ]


def _build_sparse_histograms(
    grower: _TreeGrower, blocks: Iterable[_Block], *trees: Sequence[tuple]
) -> tuple[np.ndarray, ...]:
    """Return a task's histograms in sparse form: a packed bitmask of non-empty cells, then their counts and sums."""
    counts, sums = (
        stat.T.ravel()
        for stat in grower.histograms(blocks, *map(_deserialize_trees, trees))
    )
    cells = np.flatnonzero(is_nonempty := counts > 0)
    return (
        np.packbits(is_nonempty),
        counts[cells].astype(np.min_scalar_type(counts.max())),
        sums[cells],
    )


def _gathering_pass(grower: _TreeGrower) -> Pass:
    """Build a single-stage pass that merges histograms on the driver. Its task code is constant and pickled once."""
    pickled_fn = cloudpickle.dumps(partial(_build_sparse_histograms, grower))

    def grow_level(blocks: RDD, growing: list[Tree], fresh: list[Tree]) -> list[Tree]:
        trees = _serialize_trees(growing), _serialize_trees(fresh)
        total = np.zeros(
            (2, sum(1 << len(tree.levels) for tree in growing), grower.starts[-1]),
            np.int64,
        )
        for mask, *task_stats in map_task_blocks(
            blocks,
            lambda task_blocks: cloudpickle.loads(pickled_fn)(task_blocks, *trees),
        ).collect():
            cells = np.flatnonzero(np.unpackbits(mask).view(bool))
            for acc, stat in zip(total.reshape(2, -1), task_stats, strict=True):
                acc[cells] += stat
        return grower.deepened(total.transpose(0, 2, 1), growing)

    return grow_level


def _make_shuffle_pass(grower: _TreeGrower) -> Pass:
    """Build a pass that merges histograms and selects splits on the executors."""

    def grow_level(blocks: RDD, growing: list[Tree], fresh: list[Tree]) -> list[Tree]:
        build_histograms = partial(grower.histograms, growing=growing, fresh=fresh)
        return sum_partitions(
            blocks, build_histograms, partial(grower.deepened, growing=growing)
        )

    return grow_level


def _grow_distributed(blocks: RDD, grower: _TreeGrower) -> list[Tree]:
    cached_rdds, n_applied = [blocks.persist(StorageLevel.MEMORY_AND_DISK)], 0
    n_tasks = blocks.getNumPartitions()
    can_collect = (
        n_tasks <= MAX_GATHERED_TASKS
        and n_tasks * grower.histogram_bytes <= MAX_GATHERED_BYTES
    )
    grow_level = _gathering_pass(grower) if can_collect else _make_shuffle_pass(grower)

    def run_pass(completed: list[Tree], growing: list[Tree]) -> list[Tree]:
        nonlocal n_applied
        if len(completed) - n_applied == TREES_PER_REFRESH:
            cached_rdds.append(
                cached_rdds[0]
                .map(partial(_Block.after, trees=completed[n_applied:]))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            n_applied = len(completed)
            if n_applied % TREES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
        updated_trees = grow_level(cached_rdds[-1], growing, completed[n_applied:])
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        return updated_trees

    try:
        return _run_passes(grower.settings, run_pass)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def num_tasks_per_pass(n_rows: int, cores: int) -> int:
    """Return the number of tasks to use for a pass over ``n_rows`` rows."""
    n_blocks = ceil(n_rows / BLOCK_ROWS)
    return min(
        n_blocks,
        max(2, ceil(n_blocks / BLOCKS_PER_TASK)),
        cores * ceil(n_rows / MAX_SHARD_ROWS / cores),
    )


def grow_trees(
    train: DataFrame,
    settings: BoostingSettings,
    n_rows: int | None = None,
    concurrent_fits: int = 1,
) -> tuple[list[Tree], list[np.ndarray]]:
    """Fit trees on rows with ``label`` and finite ``features``, and return them with each feature's bin thresholds.

    Pass ``n_rows`` to skip a count. ``concurrent_fits`` is the number of parallel fits, which share the cores evenly.
    """
    n_rows = train.count() if n_rows is None else n_rows
    if not n_rows:
        raise InvalidInputError("Training needs examples")
    rows = train.select(
        "label",
        "features",
        F.hash(lit(SEED), monotonically_increasing_id()).alias("key"),
    )
    thresholds = _compute_bin_thresholds(rows, n_rows, settings.bins)
    grower = _TreeGrower(
        settings, np.cumsum([0, *(len(edges) + 1 for edges in thresholds)]).tolist()
    )
    n_tasks = num_tasks_per_pass(
        n_rows,
        ceil(train.sparkSession.sparkContext.defaultParallelism / concurrent_fits),
    )
    blocks = _bin_features(rows.coalesce(n_tasks), thresholds)
    if n_rows <= BLOCK_ROWS:
        return (
            blocks.flatMap(partial(_grow_in_single_task, grower=grower)).collect(),
            thresholds,
        )
    shared_folder(train.sparkSession)
    return _grow_distributed(blocks, grower), thresholds
