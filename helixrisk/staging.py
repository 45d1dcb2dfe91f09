"""Stage intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from helixrisk.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; only a local session may leave the setting out."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        filesystem.qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="helixrisk-"))
    return sc.getCheckpointDir()


def current_scratch_folder() -> str | None:
    """Return the directory of the innermost :func:`scratch` block, if any. It is deleted when that block exits."""
    return _scratch_folder.get()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch directory, or else under the shared checkpoint directory."""
    return f"{current_scratch_folder() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the block on exit, so that micro-batches do not accumulate temporary files."""
    with filesystem.temporary_folder(spark, shared_folder(spark)) as scratch_dir:
        reset_token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(reset_token)


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage, preserving its partitioning."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def staged(
    frame: DataFrame, reader: SparkSession | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``frame`` as Parquet and read it back, using the ``reader`` session if one is given.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics, so a join broadcasts
    the table exactly when it is under the broadcast threshold. The output is partitioned by the ``by`` columns, which
    enables partition pruning on them and moves them to the end of the schema.
    """
    path = new_staging_path(frame.sparkSession, "stage")
    frame.write.parquet(path, partitionBy=list(by) or None)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    shared_folder(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
