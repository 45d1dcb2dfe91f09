"""The encoded and split dataset used to fit every model, and helpers for aggregating over it.

A fit makes hundreds of passes, each reducing the training rows to one fixed-size array. The rows are cached as NumPy
blocks and the arrays are summed by tree reduction, which avoids query planning and row conversion on every pass.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, xxhash64

from helixrisk.errors import InvalidInputError
from helixrisk.operators.examples import SEED, TRAIN, VALIDATION
from helixrisk.operators.frames import rechunk_batches
from helixrisk.staging import checkpoint_frame

# Below the minimum, task overhead outweighs the parallelism; above the maximum, a shard no longer caches well. Shards
# stay at the minimum size until there are PREFERRED_SHARDS of them.
MIN_SHARD_ROWS = 7_000
MAX_SHARD_ROWS = 1_000_000
PREFERRED_SHARDS = 64
# Maximum number of partial results that one task merges in the tree reduction.
FAN_IN = 16
LARGEST_FLOAT = float(np.finfo(np.float32).max)

# More GC-tracked objects than this between tasks means the worker has imported modules; a pass creates far fewer.
_MAX_WALKED_OBJECTS = 30_000


def shard_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hash-partition the rows and sort by a seeded hash, so fits are independent of storage layout and cluster."""
    n_shards = max(
        1, min(PREFERRED_SHARDS, n_rows // MIN_SHARD_ROWS), n_rows // MAX_SHARD_ROWS
    )
    return checkpoint_frame(
        rows.repartition(n_shards, "example_no").sortWithinPartitions(
            xxhash64(lit(SEED), "example_no")
        )
    )


def as_matrix(features: pa.Array) -> np.ndarray:
    """Convert a batch of feature arrays to a matrix, clipping values to the finite float32 range."""
    return (
        features.flatten()
        .to_numpy()
        .reshape(len(features), -1)
        .clip(-LARGEST_FLOAT, LARGEST_FLOAT)
    )


def scores_column(
    score: Callable[[np.ndarray], np.ndarray], input_col: str = "features"
) -> Column:
    """Apply ``score`` to ``input_col`` as a vectorized Arrow UDF, returning an array of scores per row."""

    def score_batch(features: pa.Array) -> pa.Array:
        scores = score(as_matrix(features))
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32),
            scores.ravel(),
        )

    return arrow_udf(score_batch, "array<double>")(input_col)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class TrainingBlock:
    """Consecutive training rows of a shard. ``key`` seeds the block's RNG, so task retries are deterministic."""

    place: int
    key: int
    features: np.ndarray
    labels: np.ndarray


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist ``blocks`` for the duration of the context. Lost partitions are recomputed from the checkpointed rows."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def to_training_blocks(rows: DataFrame, block_rows: int) -> RDD:
    """Pack ``example_no``, ``label`` and ``features`` into blocks of ``block_rows`` rows, indexed within each shard."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, chunk in enumerate(rechunk_batches(batches, block_rows)):
            features = as_matrix(chunk["features"].combine_chunks()).tobytes()
            labels = chunk["label"].to_numpy().astype(np.int8).tobytes()
            key = chunk["example_no"][0].as_py()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "place": block_idx,
                        "key": key,
                        "features": features,
                        "labels": labels,
                    }
                ]
            )

    def unpack(row: Row) -> TrainingBlock:
        labels = np.frombuffer(row.labels, np.int8)
        return TrainingBlock(
            row.place,
            abs(row.key),
            np.frombuffer(row.features, np.float32).reshape(len(labels), -1),
            labels,
        )

    return rows.mapInArrow(
        pack, "place bigint, key bigint, features binary, labels binary"
    ).rdd.map(unpack)


def _compute_task_result[Part](
    held: Iterable, per_task: Callable[[Iterable], Part]
) -> list[Part]:
    """Apply ``per_task`` to a partition, first freezing long-lived objects to reduce GC overhead.

    Workers run garbage collection after every task, and scanning all imported modules takes longer than a short pass.
    Frozen objects are excluded from those scans but are still freed by reference counting.
    """
    if len(gc.get_objects()) > _MAX_WALKED_OBJECTS:
        gc.collect()
        gc.freeze()
    return [per_task(held)]


def map_task_blocks[Part](blocks: RDD, per_task: Callable[[Iterable], Part]) -> RDD:
    """Apply ``per_task`` to each partition's blocks, producing one value per partition."""
    return blocks.mapPartitions(partial(_compute_task_result, per_task=per_task))


def _sum_task_results(blocks: RDD, per_task: Callable[[Iterable], np.ndarray]) -> RDD:
    sums = map_task_blocks(blocks, per_task)
    while (n_partitions := sums.getNumPartitions()) > 1:
        keyed = sums.mapPartitionsWithIndex(
            lambda idx, arrays: ((idx // FAN_IN, array) for array in arrays)
        )
        shuffled = keyed.partitionBy(ceil(n_partitions / FAN_IN), int).values()
        sums = shuffled.mapPartitions(lambda arrays: [reduce(np.add, arrays)])
    return sums


def sum_partitions[Result](
    blocks: RDD,
    per_task: Callable[[Iterable], np.ndarray],
    finalize: Callable[[np.ndarray], Result] = np.asarray,
) -> Result:
    """Sum the arrays that ``per_task`` returns for each partition in one pass, then apply ``finalize`` to the total.

    Both steps run on the executors, so the driver receives a single result regardless of the number of partitions.
    """
    return _sum_task_results(blocks, per_task).map(finalize).collect()[0]


def sum_iteratively(
    rounds: Sequence[RDD], map_fn: Callable[..., np.ndarray], start: np.ndarray | None
) -> np.ndarray:
    """Sum ``map_fn(element, previous)`` over each RDD in ``rounds`` in order and return the final sum.

    ``previous`` is the prior round's sum, or ``start`` in the first round. Each sum is shuffled to the next round's
    tasks, so all rounds run as a single job that returns one array.
    """
    total = _sum_task_results(
        rounds[0], lambda held: sum(map_fn(element, start) for element in held)
    )
    for round_rdd in rounds[1:]:
        pairs = round_rdd.cartesian(total.keyBy(lambda _: 0).partitionBy(1, int))
        total = _sum_task_results(
            pairs,
            lambda held: sum(
                map_fn(element, previous) for element, (_, previous) in held
            ),
        )
    return total.collect()[0]


@dataclass(frozen=True)
class TrainingSet:
    """A sharded dataset with ``example_no``, ``label``, ``split`` and ``features`` columns."""

    rows: DataFrame
    n_train: int
    width: int

    @classmethod
    def of(cls, split_df: DataFrame, n_features: int) -> "TrainingSet":
        """Shard the rows for fitting. The training split must contain both classes."""
        rows = checkpoint_frame(
            split_df.select("example_no", "label", "split", "features")
        )
        train_df = rows.filter(col("split") == TRAIN)
        n_train, min_label, max_label = train_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            raise InvalidInputError("Training needs examples of both classes")
        return cls(shard_rows(rows, n_train), n_train, n_features)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == TRAIN)

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(col("split") == VALIDATION)
