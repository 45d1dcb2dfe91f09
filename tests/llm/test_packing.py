"""Tests for minimum bin slack packing against exhaustive search, and for lossless recovery of documents from sequences."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from helixrisk.errors import InvalidInputError
from helixrisk.llm import queries
from helixrisk.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    find_best_fit_combination,
    minimum_slack_patterns,
    pack_pieces,
)
from helixrisk.llm.vocabulary import read_vocabulary
from tests.llm.corpus import (
    document,
    documents,
    sort_null_safe,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import rows, sample_dir, read_table_rows


def reference_pieces(records: list[dict], capacity: int) -> list[tuple]:
    """Return the expected ``doc_id``, piece index and token IDs of each piece."""
    tokenizer = Tokenizer.from_str(read_vocabulary().source)
    pieces = []
    for row in records:
        ids = [*tokenizer.encode(row["text"] or "").ids, 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        pieces += [
            (row["doc_id"], i, ids[max(0, end - capacity) : end])
            for i, end in enumerate(ends)
        ]
    return pieces


def test_best_fit_combination_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(200):
        available = {
            length: rng.randint(0, 3)
            for length in sorted(rng.sample(range(1, 40), 4), reverse=True)
        }
        capacity = rng.randrange(70)
        sums = (
            np.dot(counts, list(available))
            for counts in product(*(range(n + 1) for n in available.values()))
        )
        combination = find_best_fit_combination(available, capacity)
        assert combination <= Counter(available)
        assert sum(combination.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_finds_perfect_packing_where_greedy_needs_an_extra_bin():
    assert (
        sum(n for _, n in minimum_slack_patterns(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2
    )


def test_plan_for_a_trillion_pieces_is_compact_and_near_optimal():
    histogram = {
        length: int(2e9 * math.exp(-length / 600)) for length in range(1, 2049)
    }
    patterns = list(minimum_slack_patterns(histogram, 2048))
    packed_counts = Counter()
    for pattern, n_sequences in patterns:
        assert sum(pattern.elements()) <= 2048
        packed_counts.update(
            {length: n_pieces * n_sequences for length, n_pieces in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 3 * 2048
    assert (
        sum(n for _, n in patterns)
        < 1.0001 * sum(length * n for length, n in histogram.items()) / 2048
    )


def test_edge_case_pieces_round_trip_through_sequences(spark):
    records = [
        *edge_case_documents(),
        *(document(n_words, " a" * n_words) for n_words in (62, 63, 64, 127, 128)),
    ]
    pieces_df = tokenize_and_split(
        with_colliding_columns(documents(spark, records)),
        read_vocabulary(),
        capacity=64,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS row", "2 AS rank", "3 AS Offset"), capacity=64
    )
    recovered_pieces = []
    for sequence in rows(assemble_sequences(packed_df)):
        ids, pieces = np.frombuffer(sequence["ids"], "<u4").tolist(), sequence["pieces"]
        assert len(ids) <= 64
        assert [piece["offset"] for piece in pieces] == [
            0,
            *np.cumsum([piece["length"] for piece in pieces])[:-1],
        ]
        recovered_pieces += [
            (piece["doc_id"], piece["piece"], ids[piece["offset"] :][: piece["length"]])
            for piece in pieces
        ]
    assert sort_null_safe(recovered_pieces) == sort_null_safe(
        reference_pieces(records, 64)
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    empty_df = pack_pieces(tokenize_and_split(documents(spark, []), read_vocabulary()))
    assert empty_df.collect() == assemble_sequences(empty_df).collect() == []
    with pytest.raises(InvalidInputError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (None,), (9,), (8,)], "length int"),
            8,
            order=["length"],
        )


def test_packing_query_is_within_one_sequence_of_lower_bound(spark):
    packed = (
        queries.packed_pieces(spark, sample_dir("sf0.01"))
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    assert list(
        packed[["doc_id", "piece", "length", "ids_crc32"]].itertuples(index=False)
    ) == [
        (doc_id, piece, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, piece, ids in sorted(
            reference_pieces(read_table_rows(sample_dir("sf0.01"), "documents"), 2048)
        )
    ]
    assert (
        packed.start == packed.groupby("doc_id").length.cumsum() - packed.length
    ).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 2048) + 1
