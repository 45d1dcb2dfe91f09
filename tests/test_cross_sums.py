"""Test cross sums over bundled columns against sums computed separately for each pair of columns."""

import numpy as np
import pytest

from helixrisk.models import cross_sums
from helixrisk.models.cross_sums import EncodedColumn


def columns(sizes: list[int], n_rows: int, seed: int) -> list[EncodedColumn]:
    rng = np.random.default_rng(seed)
    return [
        EncodedColumn(
            rng.integers(size, size=n_rows, dtype=np.min_scalar_type(size - 1)), size
        )
        for size in sizes
    ]


@pytest.mark.parametrize("n_rows", [1, 3_000, 65_536, 140_000])
@pytest.mark.parametrize(
    "sizes", [[1], [256, 1], [128, 2, 1], [256, 3, 2, 2, 40, 70, 700]]
)
def test_bundled_sums_are_exact(n_rows, sizes):
    left_cols = columns([1, 2, 5, 9, 32], n_rows, 0)
    right_cols = columns(sizes, n_rows, 1)
    values = np.random.default_rng(2).integers(-(1 << 43), 1 << 43, n_rows)
    for left, actual in zip(
        left_cols, cross_sums.cross_sums(left_cols, right_cols, values), strict=True
    ):
        expected = [np.zeros((left.size, right.size), np.int64) for right in right_cols]
        for table, right in zip(expected, right_cols, strict=True):
            np.add.at(table, (left.codes, right.codes), values)
        assert np.array_equal(actual, np.hstack(expected))


def test_rows_are_aggregated_once_per_bundle_pair(monkeypatch):
    table_sizes = []
    original_cell_sums = cross_sums._cell_sums
    n_rows = 65_536
    monkeypatch.setattr(
        cross_sums,
        "_cell_sums",
        lambda *args: table_sizes.append(args[1]) or original_cell_sums(*args),
    )
    left_cols = columns([1, 2, 4, 8], n_rows, 0)
    right_cols = columns([256, 2, 2, 3, 20], n_rows, 1)
    cross_sums.cross_sums(left_cols, right_cols, np.ones(n_rows, np.int64))
    assert sorted(table_sizes) == [64 * 240, 64 * 256]
