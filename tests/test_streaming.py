"""Tests for streaming jobs, using shuffled input in several micro-batches and a restart that replays the last batch."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from helixrisk.errors import InvalidInputError
from helixrisk.operators.joins import join_stream
from helixrisk.operators.signals import extract_line_tokens
from helixrisk.queries import genomes_sql, quality_sql, streams_sql
from helixrisk.sources.batches import read_batches
from helixrisk.sources.published import publish
from helixrisk.sources.tables import Inputs
from helixrisk.staging import shared_folder
from helixrisk.streaming import genomes, literature, questions, scores
from helixrisk.streaming.running import StreamTrigger
from tests import brute_force
from tests.support import (
    assert_same_rows,
    write_input_tables,
    only,
    rows,
    sample_dir,
    sql_rows,
    read_table_rows,
    collect_tuples,
)


def run_with_restart(
    job: Callable, inputs: Inputs, data_dir: str, table: str, out: str
) -> DataFrame:
    records = read_table_rows(data_dir, table)
    random.Random(10).shuffle(records)
    source_dir = Path(out).parent / "arriving"
    stream_inputs = inputs.replacing(**{table: f"{source_dir}/{table}.parquet"})
    write_input_tables(source_dir, **{table: records[0::3]})
    job(stream_inputs, out).finish()

    # Simulate a crash between the sink write and the checkpoint commit, so Spark replays the batch.
    for commit_file in Path(out, "checkpoints").glob("**/commits/*"):
        commit_file.unlink()
    write_input_tables(source_dir, **{table: records[1::3]})
    write_input_tables(source_dir, **{table: records[2::3]})
    return job(stream_inputs, out, pace=StreamTrigger(files_per_batch=1)).finish()


@pytest.mark.parametrize(
    ("job", "table", "sql", "quarantine"),
    [
        (
            scores.track_best_predictions,
            "scored_predictions",
            streams_sql.STREAM_BEST_PREDICTION,
            "best_predictions",
        ),
        (
            scores.track_daily_metrics,
            "scored_predictions",
            streams_sql.STREAM_DAILY_MODEL_METRICS,
            None,
        ),
        (
            literature.track_pair_literature,
            "evidence",
            streams_sql.STREAM_PAIR_LITERATURE,
            "pair_literature",
        ),
        (
            literature.track_publication_metadata,
            "literature_responses",
            streams_sql.STREAM_LITERATURE_CACHE,
            None,
        ),
        (genomes.track_signals, "vcf_lines", streams_sql.STREAM_VCF_SIGNALS, None),
        (
            genomes.raise_toxic_alerts,
            "vcf_lines",
            streams_sql.STREAM_TOXIC_ALERTS,
            None,
        ),
    ],
    ids=["best", "daily", "literature", "metadata", "signals", "alerts"],
)
def test_streaming_output_matches_batch_result(
    spark, inputs, data_dir, out, job, table, sql, quarantine
):
    assert_same_rows(
        rows(run_with_restart(job, inputs, data_dir, table, out)),
        sql_rows(data_dir, sql),
    )
    if quarantine:
        expected_reasons = [
            (row["reason"],)
            for row in sql_rows(data_dir, quality_sql.INPUT_REJECTS)
            if row["source"] == table
        ]
        assert collect_tuples(
            spark.read.parquet(f"{out}/quarantine/{quarantine}"), "reason"
        ) == sorted(expected_reasons)


def test_each_question_is_answered_exactly_once(inputs, data_dir, out):
    answers_df = run_with_restart(
        questions.answer_continuously, inputs, data_dir, "questions", out
    )
    assert_same_rows(
        rows(answers_df), only(brute_force.answers(data_dir), answers_df.columns)
    )


def test_landed_file_analysis_matches_upload_analysis(
    spark, inputs, data_dir, tmp_path, out
):
    vcf_files = [
        file
        for file in brute_force.file_audit(data_dir)
        if file["kind"].startswith("vcf")
    ]
    uploads_dir = write_input_tables(
        tmp_path / "as_uploads",
        uploads=[
            {"upload_id": file["file_id"], "file_name": "x.vcf"} for file in vcf_files
        ],
        vcf_lines=[
            {"upload_id": line.pop("file_id"), **line}
            for line in brute_force.expected_landed_lines(data_dir)
        ],
        **{
            table: read_table_rows(data_dir, table)
            for table in ("scored_predictions", "evidence")
        },
    )
    findings_df = run_with_restart(
        genomes.analyse_landing_genomes, inputs, data_dir, "landed_files", out
    )
    expected = [
        {"file_id": row["upload_id"], **row}
        for row in sql_rows(uploads_dir, genomes_sql.VCF_ANALYSIS)
    ]
    assert_same_rows(rows(findings_df), only(expected, findings_df.columns))

    outcomes_df = read_batches(spark, f"{out}/file_outcomes").selectExpr(
        "file_id", "status = 'rejected'"
    )
    assert collect_tuples(outcomes_df) == sorted(
        (file["file_id"], file["status"] != "ok") for file in vcf_files
    )


def test_micro_batches_clean_up_scratch_files(spark, inputs, out):
    job = genomes.analyse_landing_genomes(inputs, out)
    staging_dir = Path(shared_folder(spark).removeprefix("file:"))
    initial_paths = {
        path for path in staging_dir.iterdir() if not path.name.startswith("scratch")
    }
    assert not job.finish().isEmpty()
    assert set(staging_dir.iterdir()) <= initial_paths


def test_unknown_tokens_are_filtered_before_alert_join(inputs, out, monkeypatch):
    def join_with_row_count(tokens_df: DataFrame, *args) -> DataFrame:
        return join_stream(tokens_df.observe("joined", count("*")), *args)

    monkeypatch.setattr(genomes, "join_stream", join_with_row_count)
    job = genomes.raise_toxic_alerts(inputs, out)
    job.finish()
    join_input_count = sum(
        progress.observedMetrics["joined"][0]
        for progress in job.queries[0].recentProgress
    )
    assert (
        0
        < join_input_count
        < extract_line_tokens(inputs.read("vcf_lines"), ["variant", "allele"]).count()
        / 4
    )


def test_single_file_can_be_streamed(spark, out):
    input_dir = sample_dir("sf0.001")
    best_predictions_df = scores.track_best_predictions(
        Inputs(spark, input_dir), out
    ).finish()
    assert_same_rows(
        rows(best_predictions_df),
        sql_rows(input_dir, streams_sql.STREAM_BEST_PREDICTION),
    )


def test_published_snapshot_table_cannot_be_streamed(inputs, out):
    publish(inputs.read("questions"), f"{out}/questions")
    with pytest.raises(InvalidInputError, match="can be streamed"):
        Inputs(inputs.spark, out).stream("questions")
