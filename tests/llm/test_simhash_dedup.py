"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import regex
from xxhash import xxh64_intdigest

from helixrisk.llm import queries
from helixrisk.llm.hamming import signed
from helixrisk.llm.simhash_dedup import (
    drop_near_duplicates,
    find_fingerprint_links,
    find_near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    documents,
    sort_null_safe,
    collect_sorted,
    generate_text,
)
from tests.support import sample_dir, read_table_rows


def reference_simhash(text: str | None) -> int:
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(records: list[dict]) -> list[tuple]:
    fingerprints = [reference_simhash(row["text"]) for row in records]
    ids = [row["doc_id"] for row in records]
    edges = [
        (a, b)
        for a, b in combinations(range(len(records)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return list(
        zip(
            ids,
            fingerprints,
            corpus.min_id_per_component(len(records), edges, ids),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def records() -> list[dict]:
    near_duplicates = [
        document(500 - i, generate_text("base", 900) + " " + generate_text("tail", i))
        for i in range(60)
    ]
    return [*near_duplicates, *corpus.edge_case_documents()]


def test_groups_match_brute_force_on_edge_cases(spark, records):
    expected = reference_groups(records)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, group in expected
                if group == expected[0][2]
            }
        )
        > 2
    )
    groups_df = find_near_duplicate_groups(
        corpus.with_colliding_columns(documents(spark, records))
    )
    assert collect_sorted(groups_df, *groups_df.columns) == sort_null_safe(
        (doc_id, signed(fingerprint), group) for doc_id, fingerprint, group in expected
    )


def test_keeps_one_row_per_group(spark, records):
    # Two groups can share the same minimum doc_id, so identify groups by row number.
    groups_by_row = reference_groups(
        [row | {"doc_id": row_no} for row_no, row in enumerate(records)]
    )
    min_id_by_group = {
        by_row[2]: by_id[2]
        for by_row, by_id in zip(groups_by_row, reference_groups(records), strict=True)
    }
    deduped_df = drop_near_duplicates(
        corpus.with_colliding_columns(documents(spark, records))
    )
    assert collect_sorted(deduped_df, "doc_id", "identity") == sort_null_safe(
        (doc_id, "theirs") for doc_id in min_id_by_group.values()
    )


def test_texts_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(
        spark.read.parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    )
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(place")
        == 2
    )


@pytest.mark.parametrize(
    ("distance", "index_segments", "max_cell_rows"),
    [(2, 2, 60), (5, 3, 1024), (0, 2, 1024)],
)
def test_index_finds_all_pairs_in_skewed_cells(
    spark, distance, index_segments, max_cell_rows
):
    rng = random.Random(3)
    bases = [0, (1 << 64) - 1, rng.getrandbits(64)]
    fingerprints = {
        base ^ sum({1 << rng.randrange(64) for _ in range(3)})
        for base in bases
        for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    actual_pairs = find_fingerprint_links(
        fingerprints_df, distance, index_segments, max_cell_rows
    ).collect()
    assert {frozenset(pair) for pair in actual_pairs} == {
        frozenset(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = reference_groups(read_table_rows(sample_dir("sf0.001"), "documents"))
    groups_df = queries.simhash_groups(spark, sample_dir("sf0.001"))
    assert collect_sorted(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == sort_null_safe(
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    )
