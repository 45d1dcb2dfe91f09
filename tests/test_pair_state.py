"""Tests for the pair literature stream: state reads per micro-batch and pre-aggregation of hot keys."""

import random
from pathlib import Path

from pyspark.sql.functions import size

from helixrisk.operators.evidence import resolve_evidence
from helixrisk.queries import streams_sql
from helixrisk.sources.tables import Inputs
from helixrisk.streaming.literature import track_pair_literature
from helixrisk.streaming.pair_state import preaggregate_pairs
from helixrisk.streaming.running import DISK_STATE_SETTINGS, StreamTrigger
from tests.support import (
    assert_same_rows,
    write_input_tables,
    create_input_df,
    rows,
    sql_rows,
    collect_tuples,
)


def finding(
    evidence_no: int,
    pair_id: int,
    pmids: str | None,
    strength: int = 1,
    extra: str | None = None,
) -> dict:
    text_fields = {
        "gene": f"G{pair_id}",
        "drug_name": "d",
        "sentence": f'row "{evidence_no}"',
    }
    return {
        "evidence_no": evidence_no,
        "pmid": pmids,
        "pmid_extra": extra,
        "evidence_strength_num": str(strength),
        **text_fields,
    }


def test_batch_reads_only_state_for_its_keys_and_skips_output_table(
    spark, tmp_path, out
):
    input_dir = write_input_tables(
        tmp_path / "tables",
        evidence=[finding(1000 + i, i, f"{50_000 + i}") for i in range(4_000)],
    )
    track_pair_literature(Inputs(spark, input_dir), out).finish()

    # Corrupt the output files so that any attempt to read them during the small batch fails.
    original_contents = {
        path: path.read_bytes()
        for path in Path(out, "pair_literature").rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"unreadable")
    write_input_tables(
        tmp_path / "tables", evidence=[finding(i, 20 * i, "77777") for i in range(200)]
    )
    job = track_pair_literature(Inputs(spark, input_dir), out)
    job.finish()
    for path, content in original_contents.items():
        path.write_bytes(content)

    (state_metrics,) = job.queries[0].lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (4_000, 200)
    assert 200 <= state_metrics.customMetrics["rocksdbGetCount"] <= 2 * 200
    assert_same_rows(
        rows(job.read()), sql_rows(input_dir, streams_sql.STREAM_PAIR_LITERATURE)
    )
    assert [spark.conf.get(name, None) for name in DISK_STATE_SETTINGS] == [None, None]


def test_late_rows_reorder_pmids_and_win_ties(spark, tmp_path, out):
    batches = [
        [
            finding(2**62, 0, "30000 20000", strength=2, extra="10000"),
            finding(5, 1, None),
        ],
        [
            finding(16, 0, "40000", extra="60000"),
            finding(9, 0, "50000;20000", strength=2),
        ],
        [finding(-3, 0, None, extra="70000 10000")],
    ]
    for evidence in batches:
        input_dir = write_input_tables(tmp_path / "tables", evidence=evidence)
    pairs_df = track_pair_literature(
        Inputs(spark, input_dir), out, StreamTrigger(files_per_batch=1)
    ).finish()
    assert collect_tuples(
        pairs_df, "n_rows", "pmids", "best_evidence_no", "best_pmid", "best_title"
    ) == [
        (1, "-", 5, "", 'row "5"'),
        (4, "50000,20000,40000,30000,70000,10000,60000", 9, "50000", 'row "9"'),
    ]


def test_hot_pair_is_preaggregated_to_few_rows_per_task(spark):
    rng = random.Random(3)
    evidence = [
        finding(i, i % 3 and i, f"{rng.randrange(10_000, 10_020)}")
        for i in range(6_000)
    ]
    partials_df = preaggregate_pairs(
        resolve_evidence(create_input_df(spark, "evidence", evidence).repartition(2)),
        rows_per_merge=2_000,
    )
    hot_partials = collect_tuples(
        partials_df.filter("n_rows > 1").select("n_rows", size("mentions"))
    )
    assert (
        sum(n_rows for n_rows, _ in hot_partials) == 2_000
        and [n_pmids for _, n_pmids in hot_partials] == [20] * 4
    )


def test_preaggregation_includes_rows_without_pmids(spark):
    partials_df = preaggregate_pairs(
        resolve_evidence(
            create_input_df(spark, "evidence", [finding(1, 0, None)] * 2)
        ).coalesce(1)
    )
    assert collect_tuples(partials_df, "n_rows", "mentions") == [(2, None)]
