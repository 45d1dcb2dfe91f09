"""Tests for substring deduplication against a brute-force sliding-window scan."""

import hashlib
import random

import pytest
from xxhash import xxh64_intdigest

from helixrisk.llm import queries, sightings
from helixrisk.llm.hamming import signed
from helixrisk.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    MAX_SEARCHED_COPIES,
    TEXT_BYTES_PER_BUCKET,
    AnchorScheme,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    document,
    documents,
    sort_null_safe,
    collect_sorted,
    edge_case_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import sample_dir, read_table_rows


def reference_substring_dedup(records: list[dict], window: int) -> list[tuple]:
    """Return the doc_id, word count, removed word count and remaining words of each row."""

    def sort_key(key: tuple) -> tuple:
        return key[0] is None, key[0] or 0, signed(xxh64_intdigest(key[1], 42))

    keys = [(row["doc_id"], (row["text"] or "").encode()) for row in records]
    seen, results = set(), {}
    for key in sorted(set(keys), key=sort_key):
        words, removed = key[1].split(), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        results[key] = (
            key[0],
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return sort_null_safe(results[key] for key in keys)


def outcome(deduped_df) -> list[tuple]:
    collected = collect_sorted(deduped_df, "doc_id", "n_words", "n_removed", "text")
    return sort_null_safe(
        (*fields, (text or "").encode().split()) for *fields, text in collected
    )


def generate_overlapping_documents(window: int) -> list[dict]:
    """Generate documents that share passages just under, at and over the window length, at every alignment."""
    rng = random.Random(window)
    source_words = generate_text("source", 12 * window).split()

    def build_text(doc_id: int) -> str:
        start = rng.randrange(len(source_words))
        shared_words = source_words[
            start : start + window + rng.choice((-1, 0, 0, 1, window))
        ]
        hot_passage = generate_text("hot", window) if doc_id % 3 == 0 else ""
        return " ".join(
            [
                generate_text(doc_id, rng.randrange(60)),
                *shared_words,
                generate_text(-doc_id, rng.randrange(3)),
                hot_passage,
            ]
        )

    return [
        document(doc_id, build_text(doc_id))
        for doc_id in rng.sample(range(1, 900), 300)
    ]


@pytest.mark.parametrize("window", [20, 3, 50])
def test_dedup_matches_brute_force_across_batches_and_buckets(
    spark, configure, monkeypatch, window
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    monkeypatch.setattr(sightings, "MAX_HELD_SIGHTINGS", 40)
    records = generate_overlapping_documents(window)
    deduped_df = remove_repeated_passages(
        documents(spark, records), window, text_bytes_per_bucket=10_000
    )
    assert outcome(deduped_df) == reference_substring_dedup(records, window)


def test_multi_stage_rebucketing_finds_all_passages(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    monkeypatch.setattr(sightings, "MAX_FAN_OUT", 4)
    records = generate_overlapping_documents(20)
    bucket_bytes = 4000
    assert (
        len(
            sightings.plan_bucket_spans(
                sum(len(row["text"]) for row in records) // bucket_bytes
            )
        )
        == 3
    )
    deduped_df = remove_repeated_passages(
        documents(spark, records), text_bytes_per_bucket=bucket_bytes
    )
    assert outcome(deduped_df) == reference_substring_dedup(records, 20)


@pytest.mark.parametrize(
    ("text_bytes", "spans"),
    [(30 * 10**9, [1]), (10**12, [346, 1]), (10**14, [3453, 1])],
)
def test_up_to_100_tb_needs_at_most_one_rebucketing_pass(text_bytes, spans):
    assert sightings.plan_bucket_spans(text_bytes // TEXT_BYTES_PER_BUCKET) == spans


@pytest.mark.parametrize("repeats", [0, 3 * MAX_SEARCHED_COPIES])
def test_dedup_matches_brute_force_on_edge_cases(spark, repeats):
    records = (
        edge_case_documents()
        + [document(3000, generate_text("own", 9) + " " + generate_text("copied", 30))]
        * repeats
    )
    deduped_df = remove_repeated_passages(
        with_colliding_columns(documents(spark, records))
    )
    assert {"marks", "kept", "variant", "a.b"} <= set(deduped_df.columns)
    assert outcome(deduped_df) == reference_substring_dedup(records, 20)


def test_text_outside_removed_passage_is_preserved_byte_for_byte(spark):
    texts = [" a b\tc\n", "x\n\na  b c\ty  z ", "é \n a b c\n", "a b c", None, "a b"]
    deduped_df = remove_repeated_passages(
        documents(spark, (document(*row) for row in enumerate(texts))), window=3
    )
    assert collect_sorted(deduped_df, "doc_id", "text", "removed_spans") == [
        (0, " a b\tc\n", []),
        (1, "x\n\ny  z ", [{"start": 1, "end": 4}]),
        (2, "é", [{"start": 1, "end": 4}]),
        (3, "", [{"start": 0, "end": 3}]),
        (4, None, []),
        (5, "a b", []),
    ]


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {
            (first - second) % period for first in cover for second in cover
        } == set(range(period))
    assert (
        AnchorScheme(20).period,
        AnchorScheme(20).anchor,
        len(AnchorScheme(20).anchor_starts(1307)),
    ) == (13, 8, 400)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    reference_rows = reference_substring_dedup(
        read_table_rows(data_dir, "documents"), 20
    )
    expected = (
        (*fields, hashlib.sha256(b" ".join(remaining_words)).hexdigest())
        for *fields, remaining_words in reference_rows
    )
    assert collect_sorted(
        queries.repeated_passages(spark, data_dir), "*"
    ) == sort_null_safe(expected)
