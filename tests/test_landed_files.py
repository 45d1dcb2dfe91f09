"""Test ingesting, auditing and merging files from the landing zone. The corrupt files here are synthetic."""

import gzip
import random

from helixrisk.plans import ingest
from helixrisk.plans.merges import merge_evidence_files
from helixrisk.queries import quality, release_sql
from helixrisk.sources.landed import EVIDENCE_FILES, GENOME_FILES
from helixrisk.sources.published import read_published
from helixrisk.sources.tables import Inputs
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    write_input_tables,
    create_input_df,
    rows,
    sql_rows,
    collect_tuples,
)


def files(name: str, contents: list[bytes | None], first_id: int = 0) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "landed_at": BASE_TIMESTAMP,
            "content": content,
        }
        for file_id, content in enumerate(contents, first_id)
    ]


def test_evidence_ingest_matches_brute_force(spark, data_dir):
    assert_same_rows(
        rows(quality.evidence_csv_ingest(spark, data_dir)),
        brute_force.expected_landed_evidence(data_dir),
    )


def test_genome_ingest_matches_brute_force(spark, data_dir):
    assert_same_rows(
        rows(quality.vcf_file_ingest(spark, data_dir)),
        brute_force.expected_landed_lines(data_dir),
    )


def test_audit_accounts_for_every_file(spark, data_dir):
    assert_same_rows(
        rows(quality.landed_file_audit(spark, data_dir)),
        brute_force.file_audit(data_dir),
    )


def test_fuzzed_csv_ingest_matches_brute_force(spark, tmp_path):
    rng = random.Random(8)
    fragments = [b'"', b'""', b",", b"\n", b"\r\n", b"\r", b"a", b"\\", b" ", b"\x00"]
    contents = [
        b"gene,notes,moa\n" + b"".join(rng.choices(fragments, k=rng.randint(0, 9)))
        for _ in range(3_000)
    ]
    input_dir = write_input_tables(tmp_path, landed_files=files("x.csv", contents))
    assert_same_rows(
        rows(quality.evidence_csv_ingest(spark, input_dir)),
        brute_force.expected_landed_evidence(input_dir),
    )


def test_any_line_ending_terminates_record_outside_quotes(spark, tmp_path):
    content = b'gene,notes\rA,"one\rtwo"\r\r"B"2,x\r\nC,y\nD\r'
    loaded_df = quality.evidence_csv_ingest(
        spark, write_input_tables(tmp_path, landed_files=files("x.csv", [content]))
    )
    expected = [(1, "A", "one\rtwo"), (2, "B2", "x"), (3, "C", "y"), (4, "D", "")]
    assert collect_tuples(loaded_df, "record_no", "gene", "notes") == expected


def test_rejected_files_report_expected_reason(spark):
    evidence_reasons = {
        None: "empty",
        b"\r\n\n": "no_header",
        b"a\n\xff": "invalid_utf8",
        b'a\n"x\n': "open_quote",
        b"a,a\n": "repeated_header",
        b"a\n1\n1,2": "overlong_record",
        b"a": None,
    }
    genome_reasons = {
        b"": "empty",
        b"plain": "broken_gzip",
        gzip.compress(b"line")[:-1]: "broken_gzip",
        gzip.compress(b""): None,
    }
    for file_type, name, reasons in (
        (EVIDENCE_FILES, "x.csv", evidence_reasons),
        (GENOME_FILES, "x.vcf.gz", genome_reasons),
    ):
        unpacked_df = file_type.unpack(
            create_input_df(spark, "landed_files", files(name, list(reasons)))
        )
        assert collect_tuples(
            file_type.receipts(unpacked_df), "file_id", "reason"
        ) == list(enumerate(reasons.values()))
        assert file_type.rows(unpacked_df).isEmpty()


def test_multi_chunk_files_load_atomically(spark):
    lines = [
        f"{number}\t{'é' * (number % 90)}" if number % 7 else ""
        for number in range(60_000)
    ]
    gzipped_vcf = gzip.compress("\r\n".join(lines).encode())
    unpacked_df = GENOME_FILES.unpack(
        create_input_df(
            spark, "landed_files", files("x.vcf.gz", [gzipped_vcf, gzipped_vcf[:-1]])
        )
    )
    assert collect_tuples(GENOME_FILES.rows(unpacked_df)) == [
        (0, number, line) for number, line in enumerate(lines, 1)
    ]

    csv_text = "other,gene\n" + "".join(f"x,G{number}\n" for number in range(1, 10_001))
    valid_and_truncated = files("x.csv", [csv_text.encode(), csv_text.encode() + b'"'])
    unpacked_df = EVIDENCE_FILES.unpack(
        create_input_df(spark, "landed_files", valid_and_truncated)
    )
    assert collect_tuples(EVIDENCE_FILES.rows(unpacked_df), "record_no", "gene") == [
        (i, f"G{i}") for i in range(1, 10_001)
    ]
    assert collect_tuples(EVIDENCE_FILES.receipts(unpacked_df)) == [
        (0, 10_000, None),
        (1, 0, "open_quote"),
    ]


def test_rerun_loads_only_new_files(spark, tmp_path, out):
    input_dir = write_input_tables(
        tmp_path, landed_files=files("x.csv", [b"gene\nA\n", b"gene,gene\n"])
    )
    ingest.ingest_evidence_files(Inputs(spark, input_dir), out)
    write_input_tables(
        tmp_path, landed_files=files("x.csv", [b"gene\nB\nB\n"], first_id=5)
    )
    for _ in range(2):
        loaded_df = ingest.ingest_evidence_files(Inputs(spark, input_dir), out)
        assert collect_tuples(loaded_df, "file_id", "record_no", "gene") == [
            (0, 1, "A"),
            (5, 1, "B"),
            (5, 2, "B"),
        ]
    assert collect_tuples(
        read_published(spark, f"{out}/quarantine/evidence_files")
    ) == [(1, "repeated_header")]


def test_merge_applies_each_file_once(inputs, data_dir, tmp_path, out):
    def get_title(row: dict) -> str:
        return brute_force.clean(row["sentence"]) or brute_force.clean(row["notes"])

    merge_order = {
        file["file_id"]: i
        for i, file in enumerate(brute_force.file_audit(data_dir))
        if file["resend_of"] is None
    }
    records = [
        record
        for record in brute_force.expected_landed_evidence(data_dir)
        if record["file_id"] in merge_order
    ]
    records.sort(
        key=lambda record: (merge_order[record["file_id"]], record["record_no"])
    )
    numbered_records = [
        {**record, "evidence_no": i, "file_id": None, "record_no": None}
        for i, record in enumerate(records)
    ]
    expected_pairs = {}
    for input_dir in (
        data_dir,
        write_input_tables(tmp_path, evidence=numbered_records),
    ):
        for row in sorted(
            sql_rows(input_dir, release_sql.RESOLVED_EVIDENCE),
            key=lambda row: row["evidence_no"],
        ):
            file_id = (
                None
                if input_dir == data_dir
                else records[row["evidence_no"]]["file_id"]
            )
            best_fields = {
                "best_score": row["score"],
                "best_title": get_title(row),
                "best_file_id": file_id,
            }
            initial_pair = {
                "row_id": row["row_id"],
                "n_rows": 0,
                **best_fields,
                "action": "inserted" if file_id else "unchanged",
            }
            pair = expected_pairs.setdefault(row["row_id"], initial_pair)
            pair |= {
                "n_rows": pair["n_rows"] + 1,
                **(best_fields if row["score"] > pair["best_score"] else {}),
            }
            if file_id and pair["action"] != "inserted":
                pair["action"] = "replaced" if pair["best_file_id"] else "extended"

    assert {pair["action"] for pair in expected_pairs.values()} == {
        "inserted",
        "replaced",
        "extended",
        "unchanged",
    }
    assert_same_rows(
        rows(merge_evidence_files(inputs, out)), list(expected_pairs.values())
    )
    assert_same_rows(
        rows(merge_evidence_files(inputs, out)),
        [{**pair, "action": "unchanged"} for pair in expected_pairs.values()],
    )


def test_merge_skips_original_arriving_after_its_duplicate(spark, tmp_path, out):
    contents = [b"gene,drug_name\nA,x\n"]
    for file_id in (9, 1):
        input_dir = write_input_tables(
            tmp_path, evidence=[], landed_files=files("x.csv", contents, file_id)
        )
        assert collect_tuples(
            merge_evidence_files(Inputs(spark, input_dir), out),
            "n_rows",
            "best_file_id",
        ) == [(1, 9)]
