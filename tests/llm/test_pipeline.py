"""Tests for the pipeline from raw documents to packed sequences. The toxic term is a made-up nonsense word."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from helixrisk.sources import filesystem
from helixrisk.sources.published import read_report
from helixrisk.staging import staged
from tests.llm.corpus import (
    SCHEMA,
    document,
    documents,
    sort_null_safe,
    edge_case_documents,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_packing import reference_pieces
from tests.support import rows

CLEAN, TOXIC = range(100), range(100, 140)
FOREIGN = 200
COPY = 201
NEAR_COPY = 202
QUOTING = 203


def write_tables(data_dir, records: list[dict], labelled_ids: list[int]) -> str:
    labels = {
        "doc_id": labelled_ids,
        "toxic": [int(doc_id in TOXIC) for doc_id in labelled_ids],
    }
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table(labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Return the output rows of each stage, with colliding column names added to every stage's input."""
    records = [
        *(
            document(doc_id, generate_text(doc_id, 3000 if doc_id == 1 else 80))
            for doc_id in CLEAN
        ),
        *(
            document(
                doc_id,
                generate_text(doc_id, 40) + " blorft " + generate_text(-doc_id, 40),
            )
            for doc_id in TOXIC
        ),
        document(FOREIGN, "совершенно другой язык и другие буквы " * 3, None),
        document(COPY, generate_text(0, 80)),
        document(NEAR_COPY, generate_text(1, 3001)),
        document(
            QUOTING,
            f"{generate_text('before', 60)}\n{generate_text(2, 55)}\n{generate_text('after', 60)}",
        ),
        *edge_case_documents(),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"), records, [*CLEAN[:80], *TOXIC[:30]]
    )
    docs_df = documents(spark, records)
    rows_by_stage = {"documents": records}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = staged(stage(spark, with_colliding_columns(docs_df), data_dir))
        rows_by_stage[name] = rows(docs_df)
    return rows_by_stage


def dropped(outputs: dict[str, list[dict]], stage: str) -> set:
    previous_stage = list(outputs)[list(outputs).index(stage) - 1]
    return {row["doc_id"] for row in outputs[previous_stage]} - {
        row["doc_id"] for row in outputs[stage]
    }


def test_filters_drop_expected_documents_and_preserve_clean_ones(outputs):
    assert dropped(outputs, "toxicity") == set(TOXIC)
    assert {FOREIGN, 1000, 1001, 1002, 1005} <= dropped(outputs, "language_id")
    assert {COPY, NEAR_COPY, 1011, 1012} == dropped(outputs, "simhash_near_dedup")
    assert [row["doc_id"] for row in outputs["simhash_near_dedup"]].count(2000) == 1
    assert all(
        row in outputs["substring_dedup"] for row in outputs["documents"][: len(CLEAN)]
    )


def test_all_stages_except_last_preserve_document_columns(outputs):
    assert [list(stage_rows[0]) == SCHEMA.names for stage_rows in outputs.values()] == [
        True
    ] * 5 + [False]


def test_quoted_passage_is_removed_and_remaining_text_is_packed(outputs):
    text = f"{generate_text('before', 60)}\n{generate_text('after', 60)}"
    assert document(QUOTING, text) in outputs["substring_dedup"] and not dropped(
        outputs, "substring_dedup"
    )
    packed = outputs["best_fit_packing"]
    pieces = (
        (piece["doc_id"], piece["piece"], np.frombuffer(piece["ids"], "<u4").tolist())
        for piece in packed
    )
    assert sort_null_safe(pieces) == sort_null_safe(
        reference_pieces(outputs["substring_dedup"], 2048)
    )


def test_resumes_after_failure_and_reruns_when_settings_or_input_change(
    spark, tmp_path, out, monkeypatch
):
    calls = []

    def drop_first(spark, docs_df, sf_dir):
        calls.append("drop_first")
        return staged(docs_df.filter("doc_id > 0"))

    def fail_once(spark, docs_df, sf_dir):
        calls.append("fail_once")
        if calls.count("fail_once") == 1:
            raise ConnectionError
        return docs_df

    def publish_and_get_ids() -> list[int]:
        return sorted(
            row["doc_id"]
            for row in rows(corpus_pipeline.publish_stages(spark, str(tmp_path), out))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    write_tables(tmp_path, [document(doc_id, "text") for doc_id in (0, 1, 2)], [])
    with pytest.raises(ConnectionError):
        publish_and_get_ids()
    assert publish_and_get_ids() == publish_and_get_ids() == [1, 2] and calls == [
        "drop_first",
        "fail_once",
        "fail_once",
    ]
    assert read_report(spark, f"{out}/report") == {
        "documents": 3,
        "first": 2,
        "second": 2,
    }

    monkeypatch.setitem(corpus_pipeline.SETTINGS, "second", {"window": 30})
    assert publish_and_get_ids() == [1, 2] and calls[3:] == ["fail_once"]

    write_tables(tmp_path, [document(doc_id, "text") for doc_id in (0, 1, 3)], [])
    assert publish_and_get_ids() == [1, 3]


def test_staging_tables_are_deleted_before_next_stage(spark, tmp_path, monkeypatch):
    staged_files = []

    def stage(spark, docs_df, sf_dir):
        assert not any(filesystem.exists(spark, path) for path in staged_files)
        staged_df = staged(docs_df)
        staged_files.extend(staged_df.inputFiles())
        return staged_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, [document(1, "text")], [])
        ).count()
        == 1
    )
    assert len(staged_files) == 2


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
