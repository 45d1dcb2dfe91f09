"""Test token alignment against a reference implementation that runs both tokenizers on whole documents."""

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from helixrisk.errors import MissingInputError
from helixrisk.llm import queries
from helixrisk.llm.alignment import (
    align_distinct_texts,
    count_linked_pairs,
    join_metrics_to_documents,
    parse_token_groups,
    with_agreement_metrics,
)
from helixrisk.llm.token_pairs import TokenAligner, read_tokenizer_pair
from helixrisk.staging import staged
from tests.llm.corpus import (
    SCHEMA,
    document,
    documents,
    sort_null_safe,
    collect_sorted,
    edge_case_documents,
    generate_text,
    with_colliding_columns,
)

METRIC_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
FRAGMENTS = [
    *" \n\t\r.,'-_1é漢🙂  ▁�\x00\x01",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, TokenAligner]:
    tokenizer_pair = read_tokenizer_pair()
    byte_tokenizer = Tokenizer.from_str(tokenizer_pair.byte_level.source)
    byte_tokenizer.encode_special_tokens = True
    return (
        byte_tokenizer,
        SentencePieceProcessor(model_proto=tokenizer_pair.piece_model),
        TokenAligner(tokenizer_pair),
    )


@cache
def plain_alignment(text: str | None) -> tuple[list[dict], list[tuple[int, int]]]:
    """Return the reference alignment of a text: its token groups and its links as pairs of token IDs."""
    byte_tokenizer, sp_tokenizer, _ = libraries()
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(
            b_ids, map(sp_tokenizer.id_to_piece, b_ids), strict=True
        )
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    a_ids = a_encoding.ids
    a_ends = list(accumulate(map(len, a_encoding.tokens)))
    b_ends = list(accumulate(map(len, b_bytes)))
    groups = [
        {
            "a": a_ids[bisect_right(a_ends, start) : bisect_right(a_ends, end)],
            "b": b_ids[bisect_right(b_ends, start) : bisect_right(b_ends, end)],
        }
        for start, end in pairwise([0, *sorted(set(a_ends) & set(b_ends))])
    ]
    links = [
        (a_id, b_id)
        for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]), strict=True)
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
    ]
    return groups, links


def serialize_groups(groups: list[dict]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group.values()) for group in groups
    )


def corpus() -> list[dict]:
    texts = [
        "a block ▁ in it",
        "tokenization <s> matters",
        *["unbelievable tokenization"] * 3,
        generate_text(1, 90, "cc"),
    ]
    return [
        *(document(doc_id, text) for doc_id, text in enumerate(texts)),
        *edge_case_documents(),
    ]


def reference_counts() -> tuple[Counter, set]:
    counts = Counter(
        pair for record in corpus() for pair in set(plain_alignment(record["text"])[1])
    )
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    return counts, {
        pair for pair, count in counts.items() if count == max_counts[pair[0]]
    }


def reference_metrics() -> list[tuple]:
    (counts, best_pairs), expected = reference_counts(), []
    for record in corpus():
        groups, links = plain_alignment(record["text"])
        token_counts = (sum(len(group[side]) for group in groups) for side in "ab")
        agreement = sum(link in best_pairs for link in links), sum(
            counts[link] for link in links
        )
        expected.append(
            (
                record["doc_id"],
                *token_counts,
                len(groups),
                len(links),
                *agreement,
                groups,
            )
        )
    return expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_chunking_preserves_tokenization(texts):
    aligned = libraries()[2].align(pa.array([text.encode() for text in texts]))
    assert aligned["groups"].to_pylist() == [
        serialize_groups(plain_alignment(text)[0]) for text in texts
    ]
    assert aligned["n_links"].tolist() == [
        len(plain_alignment(text)[1]) for text in texts
    ]


def test_metrics_and_pair_counts_match_reference(spark):
    docs_df = with_colliding_columns(documents(spark, corpus()))
    aligned_df = staged(align_distinct_texts(docs_df, read_tokenizer_pair()))
    assert aligned_df.count() == len({record["text"] or "" for record in corpus()})

    (expected_counts, best_pairs), counts_df = reference_counts(), count_linked_pairs(
        aligned_df
    )
    expected_pairs = [
        (*pair, count, pair in best_pairs) for pair, count in expected_counts.items()
    ]
    assert collect_sorted(
        counts_df, "a_id", "b_id", "count", "is_best"
    ) == sort_null_safe(expected_pairs)
    for max_broadcast in (len(expected_pairs), len(expected_pairs) // 2, 0):
        metrics_df = join_metrics_to_documents(
            docs_df, with_agreement_metrics(aligned_df, counts_df, max_broadcast)
        )
        assert collect_sorted(
            metrics_df.withColumn("groups", parse_token_groups()),
            *METRIC_COLUMNS,
            "groups",
        ) == sort_null_safe(reference_metrics())
        assert set(docs_df.columns) <= set(metrics_df.columns)


def test_query_hashes_groups_without_reshuffling_texts(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pq.write_table(
        pa.Table.from_pylist(corpus(), SCHEMA), tmp_path / "documents.parquet"
    )
    result_df = queries.token_alignment(spark, str(tmp_path))
    assert collect_sorted(
        result_df, *METRIC_COLUMNS, "groups_sha256"
    ) == sort_null_safe(
        (
            *row,
            (
                hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for *row, groups in reference_metrics()
    )
    assert " AS row#" not in result_df._jdf.queryExecution().optimizedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    aligned_df = staged(align_distinct_texts(docs_df, read_tokenizer_pair()))
    assert (
        join_metrics_to_documents(
            docs_df, with_agreement_metrics(aligned_df, count_linked_pairs(aligned_df))
        ).collect()
        == []
    )


def test_missing_model_error_includes_file_name(tmp_path):
    with pytest.raises(MissingInputError, match="absent.model"):
        read_tokenizer_pair(piece_path=str(tmp_path / "absent.model"))
