"""Helpers for starting a job's streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from helixrisk.sources.batches import UpsertTable

CHECKPOINTS = "checkpoints"
# Keep state in RocksDB instead of on the heap, and checkpoint only each batch's changelog.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 5


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger settings: run indefinitely every ``interval`` (such as ``1 minute``), or use ``availableNow`` if unset."""

    interval: str | None = None
    files_per_batch: int | None = None


CATCH_UP_TRIGGER = StreamTrigger()


@dataclass(frozen=True)
class StreamingJob:
    """A job's streaming queries and a ``read`` callable that returns its current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def alongside(self, other: "StreamingJob") -> "StreamingJob":
        """Return a copy of this job that also includes the queries of ``other``, such as a quarantine sink."""
        return StreamingJob([*self.queries, *other.queries], self.read)

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output. If one fails, the others are stopped."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`DISK_STATE_SETTINGS` to streams started in the block, without overriding session settings."""
    unset_keys = [
        key for key in DISK_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, DISK_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter, out: str, name: str, trigger: StreamTrigger
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{out}/{CHECKPOINTS}/{name}")
        .trigger(**trigger_options)
        .start()
    )


def append_to_files(
    stream: DataFrame, out: str, name: str, trigger: StreamTrigger
) -> StreamingJob:
    """Append to ``<out>/<name>`` using Spark's file sink, whose metadata log guarantees exactly-once output."""
    query = _start_query(
        stream.writeStream.format("parquet").option("path", f"{out}/{name}"),
        out,
        name,
        trigger,
    )
    return StreamingJob(
        [query],
        lambda: stream.sparkSession.read.schema(stream.schema).parquet(f"{out}/{name}"),
    )


def upsert_changes(
    aggregated_df: DataFrame,
    out: str,
    name: str,
    keys: Sequence[str],
    trigger: StreamTrigger,
) -> StreamingJob:
    """Upsert each micro-batch's updated rows of a streaming aggregation into ``<out>/<name>``."""
    table = UpsertTable(
        aggregated_df.sparkSession, f"{out}/{name}", aggregated_df.schema.toDDL(), keys
    )
    query = _start_query(
        aggregated_df.writeStream.outputMode("update").foreachBatch(table.write),
        out,
        name,
        trigger,
    )
    return StreamingJob([query], table.read)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    out: str,
    name: str,
    trigger: StreamTrigger,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. It must be idempotent, as the last batch may be replayed."""
    return _start_query(stream.writeStream.foreachBatch(handler), out, name, trigger)
