"""List obsolete table versions under an output or model folder. This module does not delete anything."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from helixrisk.errors import MissingInputError
from helixrisk.sources import filesystem
from helixrisk.sources.batches import BATCH_PATTERN
from helixrisk.sources.published import MARKER, VERSION_PATTERN, publish
from helixrisk.sources.retention import (
    KEEP_VERSIONS,
    validate_keep_versions,
    canonical_folder_path,
)
from helixrisk.streaming.running import CHECKPOINTS

_LISTING_SCHEMA = "table string, folder string, reason string, bytes bigint"


def _iter_table_versions(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, list[str]]]:
    """Yield each table under ``folder`` with its version names, oldest first, including uncommitted versions."""
    for child in filesystem.list_subfolders(spark, folder):
        versions = filesystem.glob(spark, child, VERSION_PATTERN) or filesystem.glob(
            spark, child, BATCH_PATTERN
        )
        if versions:
            yield child, [version.removeprefix(f"{child}/") for version in versions]
        elif not child.endswith(f"/{CHECKPOINTS}"):
            yield from _iter_table_versions(spark, child)


def list_superseded(
    spark: SparkSession, out: str, keep_versions: int = KEEP_VERSIONS
) -> DataFrame:
    """Publish a list of the version folders under a job's root output or model folder that are safe to delete.

    Each is either ``superseded`` or left ``unfinished`` by an interrupted run. The list excludes a table's latest
    committed versions, their dependencies (a release's rows, a batch table's parts), and any newer folder, where a
    write may still be in progress.
    """
    if not filesystem.exists(spark, out):
        raise MissingInputError(f"No folder at {out}")
    num_retained, retained_paths, candidates = (
        validate_keep_versions(keep_versions),
        set(),
        [],
    )
    for table, names in _iter_table_versions(spark, out):
        committed = [
            name
            for name in names
            if filesystem.exists(spark, f"{table}/{name}/{MARKER}")
        ]
        for name in committed[-num_retained:]:
            dependencies = filesystem.read_json(spark, f"{table}/{name}/{MARKER}")[
                "needs"
            ]
            retained_paths.update(
                canonical_folder_path(table, path) for path in (name, *dependencies)
            )
        reasons = dict.fromkeys(names, "unfinished") | dict.fromkeys(
            committed, "superseded"
        )
        candidates += [
            (table, name, reason)
            for name, reason in reasons.items()
            if committed and name < committed[-1]
        ]
    deletable = [
        (
            table,
            f"{table}/{name}",
            reason,
            filesystem.total_bytes(spark, f"{table}/{name}"),
        )
        for table, name, reason in candidates
        if canonical_folder_path(table, name) not in retained_paths
    ]
    return publish(
        spark.createDataFrame(deletable, _LISTING_SCHEMA),
        f"{out}/reports/superseded",
        "csv",
    )
