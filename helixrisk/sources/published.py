"""Versioned tables: every write goes to a new version folder, and readers use the latest committed version.

``payload/v000002/`` is committed once it contains ``_PUBLISHED``. A job that fails midway leaves the previous version
current, a rerun replaces a table without deleting anything, and a folder that an operator passes by mistake is never
emptied. A table supports one writer at a time. Old versions are kept unless a run opts into :mod:`.retention`.

Before writing, a writer records its target folder and the current one in the ``_LATEST`` pointer file. Whenever the
writer stops, one of the two is the latest committed version, so readers and writers need not list a table's versions.
They fall back to listing only if the pointer file is missing or partially written.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from helixrisk.errors import MissingInputError
from helixrisk.functions.expressions import quoted
from helixrisk.operators.frames import unique_column_name
from helixrisk.operators.joins import skew_safe_join
from helixrisk.sources import csv_files, filesystem
from helixrisk.sources.retention import VersionRetention, current_expiry

log = logging.getLogger(__name__)

MARKER = "_PUBLISHED"
POINTER = "_LATEST"
VERSION_PATTERN = "v" + "[0-9]" * 6 + "*"
LAYOUT_FILE = "_layout.json"
BUCKET = "key_bucket"
# Approximate number of copies of shared rows that each task writes.
COPIES_PER_TASK = 100_000

_READ_OPTIONS = {"csv": csv_files.READ_OPTIONS}
_WRITE_OPTIONS = {"csv": csv_files.WRITE_OPTIONS, "json": {"ignoreNullFields": "false"}}


def _read_pointer(spark: SparkSession, table: str) -> list[str]:
    return filesystem.try_read_json(spark, f"{table}/{POINTER}") or []


def find_latest_complete_folder(
    spark: SparkSession, table: str, pattern: str
) -> str | None:
    """Return the latest committed folder of a table whose folder names match ``pattern``, or None."""
    for name in _read_pointer(spark, table):
        if not fnmatchcase(name, pattern):
            return None
        if filesystem.exists(spark, f"{table}/{name}/{MARKER}"):
            return filesystem.qualify_path(spark, f"{table}/{name}")
    markers = filesystem.glob(spark, table, f"{pattern}/{MARKER}")
    return markers[-1].rpartition("/")[0] if markers else None


def next_version_name(spark: SparkSession, table: str) -> str:
    """Return the name of the version after the last one started, whether or not that one was committed."""
    started_versions = _read_pointer(spark, table)[:1] or filesystem.glob(
        spark, table, VERSION_PATTERN
    )
    version_numbers = (
        int(folder.rpartition("/")[2][1:].partition("-")[0])
        for folder in started_versions
    )
    return f"v{max(version_numbers, default=0) + 1:06d}"


@contextmanager
def committing(
    spark: SparkSession,
    table: str,
    name: str,
    pattern: str,
    expiry: VersionRetention | None,
) -> Iterator[set[str]]:
    """Commit the table's new folder ``name`` if the block that writes it exits without an error.

    The block adds the versions that this one depends on to the yielded set, as paths relative to the table.
    """
    table_path = filesystem.qualify_path(spark, table)
    previous_folder = find_latest_complete_folder(spark, table, pattern)
    pointer_entries = (
        [name, previous_folder.removeprefix(f"{table_path}/")]
        if previous_folder
        else [name]
    )
    # A batch's version is nested in a per-batch folder, which this run owns only if no earlier attempt created it.
    claims = (
        filesystem.claim_folder(spark, f"{table}/{subpath}")
        for subpath in (name.partition("/")[0], name)
    )
    delete_fn = next(filter(None, claims), None) if expiry else None
    filesystem.write_json(spark, f"{table}/{POINTER}", pointer_entries, replace=True)
    dependencies: set[str] = set()
    yield dependencies
    filesystem.write_json(
        spark, f"{table}/{name}/{MARKER}", {"needs": sorted(dependencies)}
    )
    if expiry:
        expiry.published(table_path, name, dependencies, delete_fn)


def current_version(
    spark: SparkSession, table: str, stamp: str | None = None
) -> str | None:
    """Return the latest committed version's folder, or None if there is none or it does not match a given ``stamp``."""
    folder = find_latest_complete_folder(spark, table, VERSION_PATTERN)
    return (
        folder if folder and (stamp is None or folder.endswith(f"-{stamp}")) else None
    )


def require_current_version(spark: SparkSession, table: str) -> str:
    """Return the latest committed version's folder, or raise ``MissingInputError`` if there is none."""
    folder = current_version(spark, table)
    if folder is None:
        raise MissingInputError(f"Nothing has been published at {table}")
    return folder


@contextmanager
def new_version(
    spark: SparkSession, table: str, stamp: str | None = None, needs: Iterable[str] = ()
) -> Iterator[str]:
    """Yield an unused version folder and commit it if the block exits without an error.

    ``needs`` lists versions of other tables, as paths relative to this one, that must not expire before this version.
    """
    name = next_version_name(spark, table) + (f"-{stamp}" if stamp else "")
    with committing(
        spark, table, name, VERSION_PATTERN, current_expiry.get()
    ) as dependencies:
        dependencies.update(needs)
        yield f"{table}/{name}"


def publish(
    df: DataFrame, table: str, file_format: str = "parquet", stamp: str | None = None
) -> DataFrame:
    """Write ``df`` as the new version of ``table`` and return the rows read back from storage."""
    spark = df.sparkSession
    with new_version(spark, table, stamp) as folder:
        df.write.format(file_format).options(
            **_WRITE_OPTIONS.get(file_format, {})
        ).save(folder)
    return spark.read.load(
        folder, file_format, df.schema, **_READ_OPTIONS.get(file_format, {})
    )


def read_published(
    spark: SparkSession,
    table: str,
    file_format: str = "parquet",
    schema: str | None = None,
) -> DataFrame:
    """Read the current version of ``table``."""
    return spark.read.load(
        require_current_version(spark, table),
        file_format,
        schema,
        **_READ_OPTIONS.get(file_format, {}),
    )


def publish_once(
    spark: SparkSession, table: str, stamp: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Build and publish ``table`` unless its current version already matches ``stamp``, making restarts idempotent."""
    existing_folder = current_version(spark, table, stamp)
    if existing_folder is None:
        return publish(build(), table, stamp=stamp)
    log.info("%s is up to date", table)
    return spark.read.parquet(existing_folder)


def publish_report(
    spark: SparkSession,
    table: str,
    report: Mapping,
    stamp: str | None = None,
    needs: Iterable[str] = (),
) -> None:
    """Log a job's metrics and publish them as a small JSON document. See :func:`new_version` for ``needs``."""
    log.info("%s: %s", table, report)
    with new_version(spark, table, stamp, needs) as folder:
        filesystem.write_json(spark, f"{folder}/report.json", report)


def read_report(spark: SparkSession, table: str) -> dict:
    """Read the latest report written by :func:`publish_report`."""
    return filesystem.read_json(
        spark, f"{require_current_version(spark, table)}/report.json"
    )


def _bucket(keys: Sequence[Column], buckets: int) -> Column:
    return pmod(xxhash64(*(key.cast("string") for key in keys)), lit(buckets))


def publish_by_key(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    file_format: str = "parquet",
    order: Sequence[str] = (),
) -> DataFrame:
    """Publish ``df`` partitioned by key hash, so that :func:`read_by_key` scans a single partition.

    There is one bucket per cluster core; a partition per key would create millions of small files. A hot key is
    still written by several tasks. If ``order`` is given, each key's rows are sorted by it across files.
    """
    buckets = df.sparkSession.sparkContext.defaultParallelism
    bucketed_df = df.withColumn(BUCKET, _bucket([col(key) for key in keys], buckets))
    bucketed_df = (
        bucketed_df.repartitionByRange(BUCKET, *keys, *order)
        if order
        else bucketed_df.hint("rebalance", BUCKET)
    )
    return _write_buckets(
        bucketed_df.sortWithinPartitions(BUCKET, *keys, *order),
        table,
        keys,
        buckets,
        file_format,
    )


def publish_joined_by_key(
    links: DataFrame,
    rows: DataFrame,
    join_key: str,
    table: str,
    keys: Sequence[str],
    file_format: str,
) -> DataFrame:
    """Join narrow ``links``, which hold the keys, to wide, shared ``rows`` and publish like :func:`publish_by_key`.

    Each wide row is shuffled to a bucket once, with an array of its links, and is exploded only at write time. Its
    copies are adjacent in the gzip files, so all but the first compress to a few bytes.
    """
    buckets = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(buckets, links.count() // COPIES_PER_TASK)
    link_columns = [quoted(name) for name in links.columns if name != join_key]
    links_col, salt_col = (
        unique_column_name(name, links, rows) for name in ("_links", "_piece")
    )
    # Salt join keys with too many links for one array. There are at most a few per task, so they can be broadcast.
    salt_counts_df = links.groupBy(join_key).agg(
        ceil(count("*") * 8 / buckets / COPIES_PER_TASK).alias(salt_col)
    )
    grouped_links_df = (
        links.join(
            broadcast(salt_counts_df.filter(col(salt_col) > 1)), join_key, "left"
        )
        .withColumn(salt_col, pmod(F.hash(*link_columns), salt_col))
        .groupBy(
            join_key,
            _bucket([col(key) for key in keys], buckets).alias(BUCKET),
            salt_col,
        )
        .agg(collect_list(struct(*link_columns)).alias(links_col))
    )
    bucketed_df = (
        skew_safe_join(grouped_links_df, rows, [join_key])
        .repartition(
            num_partitions,
            BUCKET,
            pmod(xxhash64(join_key, salt_col), lit(4 * num_partitions // buckets)),
        )
        .select(
            join_key,
            inline(links_col),
            *(quoted(name) for name in rows.columns if name != join_key),
            BUCKET,
        )
    )
    return _write_buckets(
        bucketed_df, table, keys, buckets, file_format, compression="gzip"
    )


def _write_buckets(
    bucketed_df: DataFrame,
    table: str,
    keys: Sequence[str],
    buckets: int,
    file_format: str,
    **options: str,
) -> DataFrame:
    spark = bucketed_df.sparkSession
    schema = bucketed_df.drop(BUCKET).schema
    layout = {
        "format": file_format,
        "keys": list(keys),
        "buckets": buckets,
        "schema": schema.toDDL(),
    }
    with new_version(spark, table) as folder:
        writer = bucketed_df.write.partitionBy(BUCKET).format(file_format)
        writer.options(**_WRITE_OPTIONS.get(file_format, {}), **options).save(folder)
        filesystem.write_json(spark, f"{folder}/{LAYOUT_FILE}", layout)
    return _read_buckets(spark, folder, layout).drop(BUCKET)


def _read_buckets(spark: SparkSession, folder: str, layout: Mapping) -> DataFrame:
    schema = f"{layout['schema']}, {BUCKET} bigint"
    return spark.read.load(
        folder, layout["format"], schema, **_READ_OPTIONS.get(layout["format"], {})
    )


def read_by_key(spark: SparkSession, table: str, **key: object) -> DataFrame:
    """Read the rows for one key, such as ``upload_id=7``, from a table written by :func:`publish_by_key`."""
    folder = require_current_version(spark, table)
    layout = filesystem.read_json(spark, f"{folder}/{LAYOUT_FILE}")
    predicate = col(BUCKET) == _bucket(
        [lit(key[name]) for name in layout["keys"]], layout["buckets"]
    )
    for name, value in key.items():
        predicate &= col(name) == value
    return _read_buckets(spark, folder, layout).filter(predicate).drop(BUCKET)
