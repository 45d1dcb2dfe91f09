"""Exact set membership over a known universe of keys, using a Bloom filter cascade (Larisch et al., 2017).

The first level holds the member keys, the second holds the first level's false positives (non-members), the third holds
the second level's false positives (members), and so on until none remain. The parity of the first level that rejects a
key determines its membership. Spark sets the bits and finds the false positives; only the final bit arrays are
collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bit_or
from xxhash import xxh3_128_digest

from helixrisk.llm.workers import cache_per_worker
from helixrisk.staging import staged

MAX_CASCADE_BYTES = 256 << 20
# A minimum level size avoids a long tail of levels that hold only a few keys each.
MIN_LEVEL_WORDS = 64
_MAX_HASHES = 16


class CascadeTooLargeError(ValueError):
    """Raised when a cascade would exceed the broadcast size limit."""


def _bit_positions(
    keys: Sequence[bytes], n_words: int, n_hashes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and single-bit mask for each hash of each key."""
    start, step = (
        np.frombuffer(b"".join(map(xxh3_128_digest, keys, repeat(seed))), np.uint64)
        .reshape(-1, 2)
        .T
    )
    positions = (
        start[:, None] + (step[:, None] | 1) * np.arange(n_hashes, dtype=np.uint64)
    ) % (64 * n_words)
    return (positions >> 6).astype(np.int64), np.uint64(1) << (positions & 63)


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. Each level has its own ``seed``, so hash collisions are independent across levels."""

    words: np.ndarray
    hashes: int
    seed: int

    def passes(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        word_indices, masks = _bit_positions(
            keys, len(self.words), self.hashes, self.seed
        )
        return (self.words[word_indices] & masks != 0).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for the member keys and the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the ``keys`` that are members. Keys must not be null."""
        encoded = keys.cast(pa.binary()).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        is_member = np.zeros(len(distinct_keys), bool)
        candidates = np.arange(len(distinct_keys))
        for level in self.levels:
            candidates = candidates[level.passes(distinct_keys[candidates])]
            is_member[candidates] ^= True
        return is_member[encoded.indices.to_numpy()]


def _distinct_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.selectExpr("cast(key AS binary) AS key").dropna().distinct()


def _filled(keys_df: DataFrame, n_words: int, n_hashes: int, seed: int) -> BloomFilter:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = _bit_positions(
                batch["key"].to_pylist(), n_words, n_hashes, seed
            )
            yield pa.record_batch(
                [word_indices.ravel(), masks.ravel().view(np.int64)], ["word", "mask"]
            )

    merged = (
        keys_df.mapInArrow(compute_bit_masks, "word bigint, mask bigint")
        .groupBy("word")
        .agg(bit_or("mask"))
        .toArrow()
    )
    bits = np.zeros(n_words, np.uint64)
    bits[merged[0].to_numpy()] = merged[1].to_numpy().view(np.uint64)
    return BloomFilter(bits, n_hashes, seed)


def _filter_false_positives(keys_df: DataFrame, level: BloomFilter) -> DataFrame:
    get_filter = cache_per_worker(keys_df.sparkSession, lambda: level)

    @arrow_udf("boolean")
    def might_contain(batch: pa.Array) -> pa.Array:
        return pa.array(get_filter().passes(batch.to_pylist()))

    return staged(keys_df.filter(might_contain("key")))


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes the ``key`` values in ``members_df`` from all others in ``universe_df``.

    Null keys are ignored. The cascade uses about 1.44 log2(universe / members) + 4 bits per member. Each level is sized
    before it is built, so :class:`CascadeTooLargeError` is raised before the total exceeds ``max_bytes``.
    """
    included_df = staged(_distinct_keys(members_df))
    excluded_df = staged(
        _distinct_keys(universe_df).join(included_df, "key", "left_anti")
    )
    levels, n_excluded = [], excluded_df.count()
    while n_included := included_df.count():
        log2_inverse_fpp = max(
            1.0, math.log2(math.sqrt(2) * max(n_excluded, 1) / n_included)
        )
        n_words = max(
            MIN_LEVEL_WORDS, math.ceil(n_included * log2_inverse_fpp / math.log(2) / 64)
        )
        if 8 * n_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise CascadeTooLargeError(
                f"The filters for this list need more than {max_bytes} bytes."
            )
        n_hashes = min(
            _MAX_HASHES, max(1, round(64 * n_words / n_included * math.log(2)))
        )
        levels.append(_filled(included_df, n_words, n_hashes, seed=len(levels)))
        included_df, excluded_df, n_excluded = (
            _filter_false_positives(excluded_df, levels[-1]),
            included_df,
            n_included,
        )
    return BloomCascade(tuple(levels))
