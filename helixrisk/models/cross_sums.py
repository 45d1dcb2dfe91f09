"""Grouped integer sums (cross-tabulations) for every pair of columns drawn from two lists.

The scatter-add of each row's value into its cell is the expensive step. Low-cardinality columns are therefore bundled
into one joint code, rows are aggregated once per pair of bundles, and the per-column sums are recovered as the
marginals of that small table.
"""

from collections.abc import Iterator, Sequence
from math import prod
from typing import NamedTuple

import numpy as np

# Maximum cardinality of a bundle of pivot columns. A single column may exceed it.
BUNDLE_VALUES = 256
# With fewer rows per cell, computing the marginals would cost more than bundling saves.
ROWS_PER_CELL = 2


class EncodedColumn(NamedTuple):
    """An integer-encoded column whose unsigned ``codes`` are less than ``size``."""

    codes: np.ndarray
    size: int


def _bundle_columns(
    columns: Sequence[EncodedColumn], limit: int
) -> Iterator[tuple[dict[int, int], EncodedColumn]]:
    """Yield each bundle's cardinalities by column index, along with its joint encoding.

    Columns are greedily assigned to the smallest bundle, or start a new one if that would exceed ``limit``.
    """
    bundles = []
    for col_idx, (_, size) in sorted(
        enumerate(columns), key=lambda entry: -entry[1].size
    ):
        bundles.sort(key=lambda sizes: prod(sizes.values()))
        if not bundles or prod(bundles[0].values()) * size > limit:
            bundles.insert(0, {})
        bundles[0] = {col_idx: size} | bundles[0]
    for sizes in bundles:
        first, *rest = (columns[col_idx] for col_idx in sizes)
        joint_codes = (
            first.codes.astype(np.min_scalar_type(prod(sizes.values())))
            if rest
            else first.codes
        )
        for codes, size in rest:
            joint_codes = joint_codes * size + codes
        yield sizes, EncodedColumn(joint_codes, prod(sizes.values()))


def _iter_marginals(
    table: np.ndarray, sizes: dict[int, int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Given a table with one row per joint code, yield each column's index and marginal table (one row per code)."""
    *leading, last = sizes
    for col_idx in leading:
        reshaped = table.reshape(sizes[col_idx], -1, table.shape[1])
        yield col_idx, reshaped.sum(axis=1)
        table = reshaped.sum(axis=0)
    yield last, table


def _cell_sums(cells: np.ndarray, size: int, numbers: np.ndarray) -> np.ndarray:
    table = np.zeros(size, np.int64)
    np.add.at(table, cells, numbers)
    return table


def cross_sums(
    index_cols: Sequence[EncodedColumn],
    pivot_cols: Sequence[EncodedColumn],
    numbers: np.ndarray,
) -> list[np.ndarray]:
    """Sum ``numbers`` into one table per index column.

    Each table has a row per code of its index column, and the codes of all ``pivot_cols`` concatenated as columns.
    """
    offsets = np.cumsum([0, *(column.size for column in pivot_cols)])
    sums = [np.empty((column.size, offsets[-1]), np.int64) for column in index_cols]
    pivot_bundles = list(_bundle_columns(pivot_cols, BUNDLE_VALUES))
    cells = np.empty(len(numbers), np.intp)
    for index_sizes, index in _bundle_columns(
        index_cols, len(numbers) // (ROWS_PER_CELL * BUNDLE_VALUES)
    ):
        for pivot_sizes, pivot in pivot_bundles:
            size = index.size * pivot.size
            cells[:] = (
                index.codes.astype(np.min_scalar_type(size)) * pivot.size + pivot.codes
            )
            for i, table in _iter_marginals(
                _cell_sums(cells, size, numbers).reshape(index.size, -1), index_sizes
            ):
                for j, marginal in _iter_marginals(table.T, pivot_sizes):
                    sums[i][:, offsets[j] : offsets[j + 1]] = marginal.T
    return sums
