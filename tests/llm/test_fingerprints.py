"""Tests for weighted SimHash fingerprints and their block tables, using a pure Python implementation as the reference."""

import random
from collections import Counter
from itertools import combinations, zip_longest

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from helixrisk.llm import fingerprints
from helixrisk.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    find_near_fingerprint_pairs,
    with_neighbour_counts,
)
from helixrisk.llm.hamming import signed
from tests.llm.corpus import (
    document,
    documents,
    sort_null_safe,
    collect_sorted,
    edge_case_documents,
    generate_text,
    with_colliding_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words, bit_weights = (text or "").lower().encode().split(), np.zeros(64, np.int64)
    for word, next_word in zip_longest(words, words[1:], fillvalue=b""):
        term_hash = (
            xxh64_intdigest(next_word, xxh64_intdigest(word, 42))
            if next_word
            else xxh64_intdigest(word, 42)
        )
        weight = min(len(word + next_word), fingerprints.MAX_TERM_WEIGHT)
        bit_weights += np.where(
            np.uint64(term_hash) >> np.arange(64, dtype=np.uint64) & 1, weight, -weight
        )
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def test_fingerprints_and_neighbour_counts_match_brute_force_on_edge_cases(spark):
    near_duplicates = (
        document(i, generate_text("base", 900) + " " + generate_text(i, 5))
        for i in range(20)
    )
    records = [*edge_case_documents(), *near_duplicates]
    duplicate_counts = Counter((row["doc_id"], row["text"]) for row in records)
    expected_fingerprints = {
        key: reference_fingerprint(key[1]) for key in duplicate_counts
    }

    def count_neighbours(fingerprint: int) -> int:
        return (
            sum(
                duplicate_counts[key]
                for key, other in expected_fingerprints.items()
                if (fingerprint ^ other).bit_count() <= 3
            )
            - 1
        )

    fingerprints_df = fingerprint_documents(
        with_colliding_columns(documents(spark, records))
    )
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted(
        with_neighbour_counts(fingerprints_df),
        "doc_id",
        "fingerprint",
        "copies",
        "n_neighbours",
    ) == sort_null_safe(
        (
            key[0],
            signed(fingerprint),
            duplicate_counts[key],
            count_neighbours(fingerprint),
        )
        for key, fingerprint in expected_fingerprints.items()
    )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    texts = [
        generate_text("own", 1000 - n_replaced)
        + " "
        + generate_text("other", n_replaced)
        for n_replaced in (0, 30, 400, 1000)
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, (document(*row) for row in enumerate(texts)))
    )
    original = lit(signed(reference_fingerprint(texts[0])))
    similarities = [
        row[1]
        for row in sorted(
            fingerprints_df.select(
                "doc_id", fingerprint_similarity(col("fingerprint"), original)
            ).collect()
        )
    ]
    assert (
        1 == similarities[0] > similarities[1] > similarities[2] > similarities[3] > 0.3
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "max_cell_rows"), [(3, 6, 1024), (3, 4, 120)]
)
def test_block_tables_return_each_pair_exactly_once(
    spark, radius, blocks, max_cell_rows
):
    rng = random.Random(4)
    bases = [0, rng.getrandbits(64)]
    values = {
        base ^ sum({1 << rng.randrange(64) for _ in range(2 + i % 2)})
        for base in bases
        for i in range(350)
    }
    fingerprints_df = spark.createDataFrame(
        [(None,), *((signed(value),) for value in [*values, *values])],
        "fingerprint long",
    )
    pairs = find_near_fingerprint_pairs(
        fingerprints_df, radius, blocks, max_cell_rows
    ).collect()
    assert sorted(map(sorted, pairs)) == sorted(
        sorted(map(signed, pair))
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_neighbour_counts(fingerprint_documents(documents(spark, []))).collect()
        == []
    )
