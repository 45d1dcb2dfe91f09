"""Helpers for Python workers: Arrow batch size limits and per-worker caching of broadcast models."""

import zlib
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about :data:`BATCH_BYTES`, unless the session already configures a limit.

    Spark only reads the setting when a lazy result is evaluated, so it stays set and also affects other queries in the
    session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker process and caches the result.

    Everything captured by ``factory`` is broadcast, so it must be bounded in size.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": zlib.compress(cloudpickle.dumps(factory), 1)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "result" not in state:
            state["result"] = cloudpickle.loads(zlib.decompress(state["recipe"]))()
            del state["recipe"]
        return state["result"]

    return get_or_create
