"""Test backfilling, fetching and formatting literature data. The service and its responses are mocked."""

import json
import sys
from pathlib import Path
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark import cloudpickle

from helixrisk.plans import fetching, prepared
from helixrisk.queries import literature as queries
from helixrisk.queries import literature_sql, release_sql
from helixrisk.sources.batches import read_batches
from helixrisk.sources.literature_service import (
    IDS_PER_CALL,
    LiteratureService,
    http_get,
    build_summary_requests,
)
from helixrisk.sources.published import read_report
from helixrisk.sources.tables import Inputs
from tests.support import write_input_tables, rows, score, sql_rows, collect_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_service(url: str) -> tuple[int | None, str | None]:
    query = parse_qs(urlparse(url).query)
    if "id" in query:
        return 200, json.dumps(
            {
                "result": {
                    pmid: {"title": f"On {pmid}"} for pmid in query["id"][0].split(",")
                }
            }
        )
    if query["term"] == ["A AND x & y AND (pharmacogenomics OR pharmacogenetics)"]:
        return 200, json.dumps({"esearchresult": {"idlist": ["77777"]}})
    return 503, "busy"


@pytest.fixture
def payload(spark):
    pairs = [
        ("1", 9, "A", "x & y", "-", ""),
        ("2", 5, "B", "x", "-", ""),
        ("3", 1, "C", "x", "12345", "12345"),
    ]
    schema = "row_id string, prediction_no long, gene string, drug_name string, pmids string, best_pmid string"
    return spark.createDataFrame(pairs, schema).selectExpr(
        "*", "'kept' AS best_title", "'' AS best_year"
    )


def test_fetch_with_limit_stops_once_enough_rows_can_be_filled(
    spark, payload, tmp_path, out
):
    later_df = spark.createDataFrame(
        [("4", 20, "D", "x", "-", "", "", "")], payload.schema
    )
    inputs = Inputs(
        spark,
        write_input_tables(tmp_path, literature_searches=[], literature_responses=[]),
    )
    service = LiteratureService(
        "https://service.example/", pause=0.001, get=fake_service
    )
    calls_df = fetching.fetch_literature(
        payload.union(later_df), inputs, out, service, limit=1
    )
    assert collect_tuples(calls_df, "kind", "gene", "n_ids", "outcome") == [
        ("search", "A", 0, "landed"),
        ("search", "B", 0, "failed"),
        ("summary", None, 1, "landed"),
    ]
    assert fetching.fetch_literature(
        payload.union(later_df), inputs, out, service, limit=1
    ).isEmpty()


def test_refresh_resumes_without_duplicate_calls_and_picks_up_changed_recording(
    spark, tmp_path, out, monkeypatch
):
    def make_entry(entry_no: int, kind: str, request: str, body: dict) -> dict:
        return {
            "entry_no": entry_no,
            "kind": kind,
            "request": request,
            "http_status": 200,
            "body": json.dumps(body),
        }

    def run_refresh() -> list[tuple]:
        release_df = fetching.refresh_release(
            Inputs(spark, input_dir), out, strict=True
        )
        return collect_tuples(release_df, "gene", "pmids", "best_title", "id_source")

    def raise_interrupted(*_):
        raise InterruptedError

    term = "A AND x AND (pharmacogenomics OR pharmacogenetics)"
    input_dir = write_input_tables(
        tmp_path,
        scored_predictions=[score(i, gene, "x", 0.9) for i, gene in enumerate("ABC")],
        evidence=[{"evidence_no": 1, "gene": "C", "drug_name": "x", "pmid": "12345"}],
        literature_service=[
            make_entry(5, "search", term, {"esearchresult": {"idlist": ["77777"]}}),
            make_entry(
                6, "summary", "77777", {"result": {"77777": {"title": "Found"}}}
            ),
            make_entry(
                7, "summary", "12345", {"result": {"88888": {"title": "Not asked for"}}}
            ),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fetching, "fill_from_searches", raise_interrupted)
        run_refresh()
    unchanged_rows = [("B", "-", "", "none"), ("C", "12345", "", "evidence")]
    assert run_refresh() == [("A", "77777", "Found", "fetched"), *unchanged_rows]
    assert [
        read_batches(spark, str(table_path)).count()
        for table_path in Path(out).glob("replies-*/*")
    ] == [2, 2]
    assert read_report(spark, f"{out}/reports/fill")["filled"] == 1

    write_input_tables(
        tmp_path,
        literature_service=[
            make_entry(1, "search", term, {"esearchresult": {"idlist": ["88888"]}})
        ],
    )
    assert run_refresh() == [("A", "88888", "", "fetched"), *unchanged_rows]


def test_calls_are_batched_and_throttled(spark):
    requests_df = build_summary_requests(
        spark.range(10_000, 10_001 + 3 * IDS_PER_CALL).selectExpr("string(id) AS pmid")
    )
    responses = rows(
        LiteratureService(
            "https://service.example", pause=0.1, lanes=1, get=fake_service
        ).call(requests_df)
    )
    timestamps = sorted(response["answered_at"] for response in responses)
    assert sorted(response["n_ids"] for response in responses) == [
        1,
        IDS_PER_CALL,
        IDS_PER_CALL,
        IDS_PER_CALL,
    ]
    assert (timestamps[-1] - timestamps[0]).total_seconds() >= 0.3


def test_unreachable_url_returns_no_status_or_body(tmp_path):
    assert http_get((tmp_path / "absent").as_uri()) == (None, None)


def test_live_fetch_replays_recorded_responses_without_service_url(spark, data_dir):
    outcomes_df = (
        queries.literature_live_fetch(spark, data_dir)
        .select("kind", "outcome")
        .distinct()
    )
    assert collect_tuples(outcomes_df) == [
        (kind, outcome)
        for kind in ("search", "summary")
        for outcome in ("failed", "landed")
    ]


def test_dry_run_plans_search_and_summary_backlogs(inputs, data_dir, out):
    calls = rows(
        fetching.ResponseStore(inputs, out).fetch_missing(
            prepared.load_cited_pairs(inputs), None
        )
    )
    requested_ids = [
        pmid
        for call in calls
        if call["kind"] == "summary"
        for pmid in call["request"].rpartition("=")[2].split(",")
    ]
    assert {call["outcome"] for call in calls} == {"planned"}
    assert sorted(
        (call["gene"], call["drug_name"]) for call in calls if call["kind"] == "search"
    ) == sorted(
        {
            (row["gene"], row["drug_name"])
            for row in sql_rows(data_dir, literature_sql.LITERATURE_SEARCH_BACKLOG)
        }
    )
    assert len(requested_ids) == len(set(requested_ids))
    assert set(requested_ids) >= {
        row["pmid"]
        for row in sql_rows(data_dir, literature_sql.LITERATURE_FETCH_BACKLOG)
    }


def test_release_records_nest_release_row_and_evidence_card(spark, data_dir):
    release_rows_by_id = {
        row["row_id"]: row for row in sql_rows(data_dir, release_sql.RELEASE_ROWS)
    }
    cards_by_id = {
        card["row_id"]: card
        for card in sql_rows(data_dir, literature_sql.EVIDENCE_CARDS)
    }
    records = rows(queries.release_records(spark, data_dir))
    assert sorted(record["row_id"] for record in records) == sorted(release_rows_by_id)
    for record in records:
        row, (card,) = release_rows_by_id[record["row_id"]], record["evidence_details"]
        assert {"row_id": row["row_id"], **card} == cards_by_id[row["row_id"]]
        assert (record["summary"], record["evidence"]) == (
            row["summary"],
            row["evidence_support"],
        )
        assert record["ensemble_probability"] == round(row["weighted_prob"] * 100, 2)
        assert record["probabilities"]["net"] == round(row["p_net"] * 100, 2)
        assert (record["decisions"]["ensemble"], record["decisions"]["tree_b"]) == (
            row["weighted_pred"],
            row["y_tree_b"],
        )
