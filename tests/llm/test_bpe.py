"""Tests for the backtracking BPE encoder and the decoder, using the tokenizers library as the reference."""

import hashlib
import json
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.llm import queries
from helixrisk.llm.bpe import BacktrackingEncoder, decode_documents, encode_documents
from helixrisk.llm.vocabulary import BatchEncoder, Vocabulary, read_vocabulary
from tests.llm.corpus import (
    documents,
    sort_null_safe,
    collect_sorted,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import sample_dir, read_table_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.<|=1é漢🙂",
    "  ",
    "'s",
    "'ll",
    "a",
    "the",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.source)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> BatchEncoder:
    return BatchEncoder(vocabulary, BacktrackingEncoder(vocabulary).encode)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library.encode(text).ids for text in texts
    ]


def test_overlapping_and_unreachable_merges(vocabulary):
    # Synthetic merge list: "abc" is unreachable because "bc" is merged before "ab".
    merges = [
        ["b", "c"],
        ["a", "a"],
        ["a", "b"],
        ["ab", "c"],
        ["aa", "a"],
        ["aa", "aa"],
        ["bc", "ab"],
        ["c", "aaa"],
    ]
    spec = json.loads(vocabulary.source) | {"added_tokens": []}
    tokens = [*"abc", *map("".join, merges)]
    spec["model"] |= {
        "merges": merges,
        "vocab": {token: token_id for token_id, token in enumerate(reversed(tokens))},
    }
    bpe_encoder = BacktrackingEncoder(Vocabulary(json.dumps(spec), {}))
    reference = Tokenizer.from_str(json.dumps(spec))
    for word in (
        "".join(letters)
        for size in range(1, 9)
        for letters in product("abc", repeat=size)
    ):
        assert bpe_encoder.encode(word) == reference.encode(word).ids


def test_edge_case_documents_round_trip(spark, vocabulary, library):
    encoded_df = encode_documents(
        with_colliding_columns(documents(spark, edge_case_documents())), vocabulary
    )
    assert collect_sorted(
        decode_documents(encoded_df, vocabulary), "doc_id", "ids", "decoded", "row"
    ) == sort_null_safe(
        (
            row["doc_id"],
            library.encode(row["text"] or "").ids,
            row["text"] or "",
            "theirs",
        )
        for row in edge_case_documents()
    )
    assert (
        decode_documents(
            encode_documents(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decoding_malformed_ids_matches_reference_tokenizer(spark, vocabulary, library):
    truncated_ids = library.encode("a漢🙂").ids[:-1]
    id_lists = [None, [], [None, 64, -5, 10**6], truncated_ids, list(range(50_257))]
    decoded_df = decode_documents(
        spark.createDataFrame(enumerate(id_lists), "place int, ids array<int>"),
        vocabulary,
    )
    assert [text for _, text in collect_sorted(decoded_df, "place", "decoded")] == [
        *("", "", "a"),
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists[3:]),
    ]


def test_unsupported_or_missing_tokenizer_raises(vocabulary, tmp_path):
    (tmp_path / "folding.json").write_text(
        json.dumps(json.loads(vocabulary.source) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(InvalidInputError, match="byte-level"):
        read_vocabulary(str(tmp_path / "folding.json"))
    with pytest.raises(MissingInputError):
        read_vocabulary(str(tmp_path / "absent.json"))


def test_round_trip_query_hashes_ids_and_text(spark, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"]).ids
        texts = (",".join(map(str, ids)), row["text"])
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    result_df = queries.token_round_trip(spark, sample_dir("sf0.001"))
    assert collect_sorted(result_df, *result_df.columns) == sort_null_safe(
        map(build_expected_row, read_table_rows(sample_dir("sf0.001"), "documents"))
    )
