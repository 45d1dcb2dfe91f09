"""Tests for the operational behaviour of release jobs: quarantine, reports, restarts, verification and exports."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from helixrisk.errors import InvalidInputError, VerificationError
from helixrisk.operators.ensemble import valid_predictions
from helixrisk.operators.evidence import resolve_evidence
from helixrisk.operators.exports import detail_exports
from helixrisk.operators.literature import attach_literature
from helixrisk.operators.payload import merge_with_evidence
from helixrisk.plans import exports, merges, prepared, release
from helixrisk.plans.quarantine import screen_inputs
from helixrisk.sources.published import read_by_key, read_published, read_report
from helixrisk.sources.retention import expiring
from helixrisk.sources.tables import Inputs
from tests.support import (
    BASE_TIMESTAMP,
    create_arrow_table,
    write_input_tables,
    create_input_df,
    score,
    collect_tuples,
)

SCORES = [
    score(1, "A", "x", 0.2),
    score(2, "A", "x", 0.9),
    score(3, "A", "y", 0.6),
    score(4, "B", "x", 0.1),
    score(5, "", "x", 1),
]
EVIDENCE = [
    {"evidence_no": 1, "gene": "A", "drug_name": "x", "pmid": "12345"},
    {"evidence_no": 2, "gene": "C", "drug_name": "x"},
    {"evidence_no": 3, "gene": " D ", "drug_name": "NA"},
]


@pytest.fixture
def small(spark, tmp_path) -> Inputs:
    return Inputs(
        spark,
        write_input_tables(
            tmp_path / "in", scored_predictions=SCORES, evidence=EVIDENCE
        ),
    )


def versions(output_dir: str, table: str) -> int:
    return len(list(Path(output_dir, table).glob("v*/_PUBLISHED")))


def test_weights_are_not_normalised_and_votes_are_not_recomputed(spark):
    prediction = {**score(1, "A", "x", 0.2), "p_tree_a": "0.9", "y_tree_a": "1"}
    scored_df = valid_predictions(
        create_input_df(spark, "scored_predictions", [prediction]), (2, 1, 1e-7)
    )
    assert collect_tuples(
        scored_df, "weighted_prob", "weighted_pred", "majority_pred"
    ) == [(0.9 * 2 + 0.2 + 0.2 * 1e-7, 1, 0)]


def test_finalize_quarantines_invalid_rows_and_writes_report(small, spark, out):
    payload_df = release.finalize(small, out)
    assert collect_tuples(payload_df, "prediction_no", "evidence_no", "summary") == [
        (2, 1, ""),
        (3, None, ""),
        (4, None, ""),
    ]
    assert read_report(spark, f"{out}/reports/finalize") == {
        "valid_predictions": 4,
        "pairs": 3,
    }
    assert collect_tuples(
        read_published(spark, f"{out}/quarantine/evidence"), "gene", "reason"
    ) == [(" D ", "drug_blank")]
    assert collect_tuples(
        read_published(spark, f"{out}/quarantine/scored_predictions"),
        "prediction_no",
        "reason",
    ) == [(5, "gene_blank")]


def test_expiry_retains_data_of_current_release(small, spark, out):
    with expiring(keep_versions=1):
        release_df = release.release_scores(small, out)
        for _ in range(2):
            release.add_summaries(release_df.limit(1), out)
    assert (
        release.read_release(spark, out).count(),
        versions(out, release.SUMMARISED),
    ) == (3, 2)


def test_interrupted_release_resumes_and_new_inputs_trigger_rebuild(
    small, spark, tmp_path, out, monkeypatch
):
    def interrupt(payload_df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "summarise", interrupt)
        release.release_scores(small, out)
    assert versions(out, "release") == 0

    for _ in range(2):
        assert collect_tuples(
            release.release_scores(small, out, strict=True), "prediction_no"
        ) == [(2,), (3,), (4,)]
        assert [
            versions(out, table)
            for table in (release.PAYLOAD, release.WITH_LITERATURE, "release")
        ] == [1, 1, 1]
    assert read_report(spark, f"{out}/release")["verified"]

    updated_inputs = Inputs(
        spark,
        write_input_tables(
            tmp_path / "in", scored_predictions=[score(6, "E", "x", 0.5)]
        ),
    )
    assert release.release_scores(updated_inputs, out).count() == 4


def test_modified_input_with_same_file_size_triggers_new_release(spark, tmp_path, out):
    input_dir = write_input_tables(
        tmp_path / "in", scored_predictions=[score(1, "A", "x", 0.1)], evidence=EVIDENCE
    )
    (part_file,) = Path(input_dir, "scored_predictions.parquet").iterdir()
    original_size = part_file.stat().st_size
    assert collect_tuples(
        release.release_scores(Inputs(spark, input_dir), out), "weighted_pred"
    ) == [(0,)]
    pq.write_table(
        create_arrow_table("scored_predictions", [score(1, "A", "x", 0.9)]), part_file
    )
    assert part_file.stat().st_size == original_size
    assert collect_tuples(
        release.release_scores(Inputs(spark, input_dir), out), "weighted_pred"
    ) == [(1,)]


def test_release_preserves_all_columns_from_both_inputs(spark, tmp_path, out):
    scores = [{**row, "Site": "lab", "run.name": "r1"} for row in SCORES]
    evidence = [
        {**row, "site": " ward ", "summary": "theirs", "odd `name`": "kept"}
        for row in EVIDENCE
    ]
    inputs = Inputs(
        spark,
        write_input_tables(tmp_path, scored_predictions=scores, evidence=evidence),
    )
    extra_columns = (
        "Site",
        "`run.name`",
        "site_gold",
        "summary_gold",
        "`odd ``name```",
    )
    assert collect_tuples(
        release.release_scores(inputs, out),
        "prediction_no",
        "scored_at",
        *extra_columns,
        "pmid",
    )[:2] == [
        (2, BASE_TIMESTAMP, "lab", "r1", "ward", "theirs", "kept", "12345"),
        (3, BASE_TIMESTAMP, "lab", "r1", "", "", "", ""),
    ]


def test_verification_reports_all_violations_before_failing(spark, out):
    # Synthetic summaries with deliberate rule violations.
    summaries = [
        ("1", "A", "x", "a with X"),
        ("2", "", "x", "Drug (row 3)"),
        ("3", "B", "NA", None),
        ("4", "B", "y", "y"),
    ]
    with pytest.raises(VerificationError, match="all: 6"):
        release.verify(
            spark.createDataFrame(
                summaries,
                "row_id string, gene string, drug_name string, summary string",
            ),
            out,
        )
    assert collect_tuples(read_published(spark, f"{out}/violations")) == [
        ("2", "gene_blank", None),
        ("2", "placeholder", None),
        ("2", "summary_missing_drug", "x"),
        ("3", "drug_blank", None),
        ("3", "summary_blank", None),
        ("4", "summary_missing_gene", "B"),
    ]
    expected_totals = {
        "rule": "all",
        "n_checked": 4,
        "n_violations": 6,
        "n_failed_rows": 3,
        "first_row_id": "2",
        "passed": False,
    }
    assert expected_totals in read_report(spark, f"{out}/reports/verification")["rules"]


def test_strict_validation_error_identifies_table_and_row(inputs, out):
    with pytest.raises(
        InvalidInputError,
        match=r"Row \d+ of evidence cannot be used: (gene|drug)_blank",
    ):
        screen_inputs(inputs, out, strict=True)


def test_gene_drug_pmid_and_year_columns_are_resolved_by_name(spark):
    evidence_df = spark.createDataFrame(
        [(1, "A", "x", "22222", "99999", "11111", "1999")],
        "evidence_no long, gene_id string, drug_norm string, PMID string, pmid_n string, "
        "`PMIDs (old)` string, Year string",
    )
    resolved_df = resolve_evidence(evidence_df)
    enriched_df = attach_literature(resolved_df.select("row_id"), resolved_df)
    assert collect_tuples(enriched_df, "pmids", "best_pmid", "best_year") == [
        ("22222,11111", "22222", "1999")
    ]


@pytest.mark.parametrize(
    ("how", "sides"),
    [
        ("inner", {"both": 2}),
        ("left", {"both": 2, "prediction_only": 2}),
        ("right", {"both": 2, "evidence_only": 1}),
        ("outer", {"both": 2, "prediction_only": 2, "evidence_only": 1}),
    ],
)
def test_merge_preserves_conflicting_columns_for_each_join_type(small, how, sides):
    predictions_df = prepared.load_predictions(small).withColumnRenamed(
        "true_label", "notes"
    )
    merged_df = merge_with_evidence(predictions_df, prepared.evidence(small), how)
    assert {"notes", "notes_evidence"} <= set(merged_df.columns)
    assert dict(collect_tuples(merged_df.groupBy("side").count())) == sides


def test_merge_scores_is_idempotent(small, tmp_path, out):
    release.finalize(small, out)
    scores = [
        score(0, "A", "y", 0.6),
        score(7, "A", "x", 0.9),
        score(8, "C", "x", 0.3),
        score(9, "B", "x", "high"),
    ]
    incremental_inputs = small.replacing(
        scored_predictions=write_input_tables(
            tmp_path / "later", scored_predictions=scores
        )
        + "/scored_predictions.parquet"
    )
    expected = [
        (0, None, "updated"),
        (2, 1, "unchanged"),
        (4, None, "unchanged"),
        (8, 2, "inserted"),
    ]
    assert (
        collect_tuples(
            merges.merge_scores(incremental_inputs, out),
            "prediction_no",
            "evidence_no",
            "action",
        )
        == expected
    )
    assert collect_tuples(
        merges.merge_scores(incremental_inputs, out),
        "prediction_no",
        "evidence_no",
        "action",
    ) == [(*row[:2], "unchanged") for row in expected]


def test_export_writes_sorted_csv_and_reports_unknown_names_without_failing(
    small, spark, tmp_path, out
):
    requested_pairs = [
        (" a", None),
        ("b", ""),
        ("nope", None),
        ("A", "X"),
        ("A", "nope"),
        (None, "x"),
    ]
    write_input_tables(
        tmp_path / "in",
        export_requests=[
            {"request_id": i, "gene": gene, "drug_name": drug}
            for i, (gene, drug) in enumerate(requested_pairs)
        ],
    )
    exports.export_toxic(prepared.release(small), small, out)

    part_files = sorted(Path(out, "toxic_exports").glob("v*/*/*.csv"))
    exported_records = [
        record
        for part_file in part_files
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [
        (record["position"], record["drug_name"]) for record in exported_records
    ] == [("1", "x"), ("2", "y")]
    assert read_by_key(spark, f"{out}/toxic_exports", gene_key="a").count() == 2
    status_df = read_published(spark, f"{out}/export_status")
    assert [
        row[1:]
        for row in collect_tuples(status_df, "request_id", "status", "file_name")
    ] == [
        ("ok", "export_a_toxic.csv"),
        ("empty", "export_b_toxic.csv"),
        ("gene_not_found", None),
        ("ok", "export_a_x.csv"),
        ("pair_not_found", None),
        ("invalid", None),
    ]


def test_detail_export_omits_missing_columns(spark):
    requests_df = create_input_df(
        spark, "export_requests", [{"request_id": 1, "gene": "a", "drug_name": "X"}]
    )
    payload_df = spark.createDataFrame(
        [("A", "x", "binder", "?")],
        "gene string, drug_name string, moa string, other string",
    )
    assert collect_tuples(detail_exports(requests_df, payload_df)) == [
        ("a", "x", "A", "x", "binder")
    ]
