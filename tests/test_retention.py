"""Tests for long version histories: current-version lookup without a listing, compaction and opt-in expiry."""

from pathlib import Path

import pytest

from helixrisk.errors import InvalidInputError
from helixrisk.models.folder import LOOKUP, ModelStore
from helixrisk.plans.housekeeping import list_superseded
from helixrisk.sources import filesystem
from helixrisk.sources.batches import AppendTable, UpsertTable, read_batches
from helixrisk.sources.published import (
    POINTER,
    new_version,
    publish_report,
    read_report,
)
from helixrisk.sources.retention import expiring
from tests.support import collect_tuples


def versions(table_path: str | Path) -> list[str]:
    return sorted(path.name for path in Path(table_path).iterdir() if path.is_dir())


def write_interrupted_version(spark, table_path: str) -> None:
    with pytest.raises(InterruptedError), new_version(spark, table_path) as version_dir:
        filesystem.write_json(spark, f"{version_dir}/report.json", "half")
        raise InterruptedError


def write_failing_batch(table: AppendTable, batch_id: int) -> None:
    with pytest.raises(Exception, match="stopped"):
        table.write(
            table.spark.range(1).selectExpr(
                "if(id = 0, raise_error('stopped'), id) AS id"
            ),
            batch_id,
        )


@pytest.fixture
def listed_folders(monkeypatch) -> list[str]:
    """Record the path of every directory listed during the test."""
    folders = []
    original_matching = filesystem._matching

    def record_listing(spark, folder: str, pattern: str):
        folders.append(folder)
        return original_matching(spark, folder, pattern)

    monkeypatch.setattr(filesystem, "_matching", record_listing)
    return folders


def test_reads_and_writes_do_not_list_version_history(spark, out, listed_folders):
    report_path = f"{out}/report"
    table = AppendTable(spark, f"{out}/rows", "id bigint")
    publish_report(spark, report_path, {"run": 0})
    table.write(spark.range(1), 0)
    listed_folders.clear()
    for run in (1, 2):
        write_interrupted_version(spark, report_path)
        write_interrupted_version(spark, report_path)
        write_failing_batch(table, run)
        assert (read_report(spark, report_path), table.next_batch()) == (
            {"run": run - 1},
            run,
        )
        publish_report(spark, report_path, {"run": run})
        table.write(spark.range(run, run + 1), run)
    assert (
        read_report(spark, report_path),
        collect_tuples(read_batches(spark, table.folder)),
    ) == ({"run": 2}, [(0,), (1,), (2,)])
    assert not {report_path, table.folder} & set(listed_folders)


@pytest.mark.parametrize(
    "damage",
    [Path.unlink, lambda path: path.write_text('["v0000')],
    ids=["lost", "torn"],
)
def test_missing_or_corrupt_pointer_falls_back_to_listing(spark, out, damage):
    for run in range(3):
        publish_report(spark, out, {"run": run})
    damage(Path(out, POINTER))
    assert read_report(spark, out) == {"run": 2}
    publish_report(spark, out, {"run": 3})
    assert (read_report(spark, out), versions(out)[-1]) == ({"run": 3}, "v000004")


def test_expiry_deletes_only_superseded_versions_from_current_run(spark, out):
    publish_report(spark, out, {"run": "earlier"})
    Path(out, "by-hand").mkdir()
    with expiring(keep_versions=2):
        for run in range(5):
            publish_report(spark, out, {"run": run})
        write_interrupted_version(spark, out)
    assert (read_report(spark, out), versions(out)) == (
        {"run": 4},
        ["by-hand", "v000001", "v000005", "v000006", "v000007"],
    )
    for run in range(3):
        publish_report(spark, out, {"run": run})
    assert len(versions(out)) == 8
    with pytest.raises(InvalidInputError), expiring(keep_versions=0):
        publish_report(spark, out, {})


def test_model_store_retains_latest_artefact(spark, out):
    store = ModelStore(spark, out)
    with expiring(keep_versions=1):
        for size in (1, 2, 3):
            store.save_lookup(
                spark.range(size).selectExpr(
                    "'gene' AS kind", "string(id) AS name", "id AS code"
                )
            )
    assert (store.load_lookup().count(), versions(f"{out}/{LOOKUP}")) == (
        3,
        ["v000003"],
    )


def test_version_is_retained_while_referenced_by_manifest(spark, out):
    with expiring(keep_versions=1):
        publish_report(spark, f"{out}/rows", {})
        publish_report(spark, f"{out}/manifest", {}, needs=["../rows/v000001"])
        for _ in range(3):
            publish_report(spark, f"{out}/rows", {})
        assert versions(f"{out}/rows") == ["v000001", "v000004"]
        publish_report(spark, f"{out}/manifest", {}, needs=["../rows/v000004"])
    assert versions(f"{out}/rows") == ["v000004"]


@pytest.mark.parametrize("keys", [(), (["id"],)], ids=["append", "upsert"])
def test_compaction_bounds_file_count_over_many_batches(spark, out, keys):
    with expiring():
        table = (UpsertTable if keys else AppendTable)(
            spark, out, "id bigint", *keys, merge_every=3
        )
    previous_df, max_file_count = table.read(), 0
    for batch_id in range(20):
        table.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        assert all(
            Path(path.removeprefix("file:")).exists()
            for path in previous_df.inputFiles()
        )
        previous_df, max_file_count = table.read(), max(
            max_file_count, len(list(Path(out).rglob("*.parquet")))
        )
    assert max_file_count <= 6 and len(versions(out)) <= 4
    assert collect_tuples(read_batches(spark, out)) == [
        (batch_id,) for batch_id in range(20)
    ]


def test_expiry_retains_partial_output_of_earlier_batch_attempt(spark, out):
    write_failing_batch(AppendTable(spark, out, "id bigint"), 0)
    with expiring(keep_versions=1):
        table = AppendTable(spark, out, "id bigint", merge_every=2)
    for batch_id in range(2):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert (versions(f"{out}/batch-0000000000"), collect_tuples(table.read())) == (
        ["v000001"],
        [(0,), (1,)],
    )


def test_compacting_small_batches_does_not_rewrite_large_files(spark, out):
    table = UpsertTable(spark, out, "id bigint, value string", ["id"], merge_every=2)
    table.write(spark.range(20_000).selectExpr("id", "md5(string(id)) AS value"), 0)
    large_files = set(table.read().inputFiles())
    for batch_id in range(1, 6):
        table.write(
            spark.range(batch_id, batch_id + 1).selectExpr("id", "'new' AS value"),
            batch_id,
        )
    assert (
        large_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == len(large_files) + 1
    )
    assert (table.read().count(), table.read().filter("value = 'new'").count()) == (
        20_000,
        5,
    )


def test_list_superseded_reports_removable_versions_without_deleting(spark, out):
    for _ in range(3):
        publish_report(spark, f"{out}/reports/rows", {})
        write_interrupted_version(spark, f"{out}/reports/rows")
    publish_report(spark, f"{out}/manifest", {}, needs=["../reports/rows/v000001"])
    table = AppendTable(spark, f"{out}/log", "id bigint", merge_every=3)
    for batch_id in range(4):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)

    paths_before = set(Path(out).rglob("*"))
    removable_versions = collect_tuples(
        list_superseded(spark, out, keep_versions=1).filter("bytes > 0"),
        "folder",
        "reason",
    )
    assert [
        (folder.removeprefix(f"file:{out}/"), reason)
        for folder, reason in removable_versions
    ] == [
        ("log/batch-0000000000/v000001", "superseded"),
        ("log/batch-0000000001/v000001", "superseded"),
        ("reports/rows/v000002", "unfinished"),
        ("reports/rows/v000003", "superseded"),
        ("reports/rows/v000004", "unfinished"),
    ]
    assert paths_before <= set(Path(out).rglob("*"))
