"""Tests for Wu-Manber multi-pattern search and benchmark decontamination, using brute-force matching as the reference."""

import re
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helixrisk.llm import wu_manber
from helixrisk.llm.decontamination import (
    MAX_PART_BYTES,
    clean_passages,
    drop_contaminated,
    find_contamination,
    summarize_leaked_items,
)
from helixrisk.llm.wu_manber import WuManber
from tests.llm.corpus import (
    document,
    documents,
    sort_null_safe,
    collect_sorted,
    edge_case_documents,
    generate_text,
    with_colliding_columns,
)

COLUMNS = ("doc_id", "n_words", "spans", "n_hit", "item_ids", "contaminated")
SCHEMA = "item_id bigint, text string"
WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Synthetic benchmark items covering long, overlapping, duplicate and short texts, texts with no words, and a null ID.
BENCHMARK_ITEMS = [
    (9, generate_text("first", 30)),
    (10, generate_text("first", 14) + " other ending"),
    (10, generate_text("second", 12)),
    *[(11, "Two words")] * 2,
    (12, "s"),
    (13, "ÄÖÜ Straße no break"),
    (14, "again " * 12),
    (15, "x" * 70_000),
    (16, None),
    (17, "?! _"),
    (None, generate_text("unnamed", 11)),
]


def corpus() -> list[dict]:
    item_words = generate_text("first", 30).split()
    texts = [
        f"{generate_text(1, 20)} {', '.join(item_words[3:15]).upper()}. {generate_text(2, 20)}\n{'_'.join(item_words[18:28])}",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        "q" + " ".join(item_words[:10]),
        " ".join(item_words[20:]) + "q",
        generate_text("second", 12) + " two-words " + generate_text("second", 12),
    ]
    return [
        *(document(i, text) for i, text in enumerate(texts)),
        *edge_case_documents(),
    ]


def reference_contamination(
    records: list[dict], items: list[tuple], window: int
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(WORD_PATTERN, (text or "").encode().lower()))

    item_ids_by_ngram = {}
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for i in range(max(1, len(item_words) - window + 1)):
            item_ids_by_ngram.setdefault(item_words[i : i + window], set()).add(item_id)
    expected = []
    for record in records:
        words, hit_positions, matched_ids = tokenize(record["text"]), set(), set()
        for i, ngram in (
            (i, words[i : i + size])
            for size in set(map(len, item_ids_by_ngram))
            for i in range(len(words))
        ):
            if ngram in item_ids_by_ngram:
                hit_positions.update(range(i, i + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram] - {None}
        runs = (
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        expected.append(
            (
                record["doc_id"],
                len(words),
                spans,
                len(hit_positions),
                sorted(map(str, matched_ids)),
                bool(hit_positions),
            )
        )
    return sort_null_safe(expected)


@settings(deadline=None, database=None)
@given(
    st.text("ab\x00", max_size=60),
    st.integers(1, 30),
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 50))),
)
def test_search_finds_all_occurrences(fragment, repeats, slices):
    text = (fragment * repeats).encode()
    patterns = [
        prefix + text[start : start + size]
        for start, size in slices
        for prefix in (b"", b"a", b"aaaaaaaaab")
    ]
    starts, pattern_ids = WuManber(pa.array(patterns, pa.binary())).occurrences(text)
    assert sorted(zip(pattern_ids.tolist(), starts.tolist(), strict=True)) == [
        (pattern_id, match.start())
        for pattern_id, pattern in enumerate(patterns)
        if pattern
        for match in re.finditer(b"(?=%s)" % pattern, text)
    ]


def test_search_skips_most_positions():
    searcher = WuManber(
        pa.array([generate_text(seed, 10, "bb").encode() for seed in range(50)])
    )
    assert searcher.inspected_share(generate_text("text", 20_000, "bb").encode()) < 0.15


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(10, MAX_PART_BYTES), (10, 150), (3, MAX_PART_BYTES)]
)
def test_contamination_matches_brute_force(spark, window, part_bytes):
    docs_df = with_colliding_columns(documents(spark, corpus()))
    result_df = find_contamination(
        docs_df,
        with_colliding_columns(spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)),
        window,
        part_bytes,
    )
    assert collect_sorted(result_df, *COLUMNS) == reference_contamination(
        corpus(), BENCHMARK_ITEMS, window
    )
    assert set(result_df.columns) == {*docs_df.columns, *COLUMNS}


def test_documents_are_not_shuffled(spark):
    docs_df = spark.range(10).selectExpr("id AS doc_id", "string(id) AS text")
    result_df = find_contamination(
        docs_df, spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("share", [0.0, 0.5])
def test_only_contaminated_documents_are_dropped(spark, share):
    docs_df = with_colliding_columns(documents(spark, corpus()))
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA), share
    )
    expected = [
        (row[0], "theirs")
        for row in reference_contamination(corpus(), BENCHMARK_ITEMS, 10)
        if row[3] <= share * row[1]
    ]
    assert clean_df.columns == docs_df.columns and collect_sorted(
        clean_df, "doc_id", "n_words"
    ) == sort_null_safe(expected)


def reference_passages(record: dict, margin: int, min_words: int) -> list[tuple]:
    ((doc_id, n_words, spans, *_),) = reference_contamination(
        [record], BENCHMARK_ITEMS, 10
    )
    if not spans:
        return [(doc_id, 0, 0, record["text"])]
    text = record["text"].encode()
    words = list(re.finditer(WORD_PATTERN, text.lower()))
    removed_positions = {
        i for span in spans for i in range(span["start"] - margin, span["end"] + margin)
    }
    runs = [
        list(run)
        for is_removed, run in groupby(range(n_words), removed_positions.__contains__)
        if not is_removed
    ]
    bounds = [
        (
            run[0],
            run[0] and words[run[0]].start(),
            words[run[-1]].end() if run[-1] < n_words - 1 else len(text),
        )
        for run in runs
        if len(run) >= min_words
    ]
    return [
        (doc_id, passage_index, first_word, text[start:end].decode())
        for passage_index, (first_word, start, end) in enumerate(bounds)
    ]


@pytest.mark.parametrize(("margin", "min_words"), [(0, 1), (3, 5)])
def test_clean_passages_returns_uncontaminated_text_between_matches(
    spark, margin, min_words
):
    records = [*corpus(), document(50, "« Ça, two two words words: é🙂 !\n")]
    docs_df = with_colliding_columns(documents(spark, records))
    items_df = spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)
    passages_df = clean_passages(docs_df, items_df, margin, min_words)
    expected = [
        (*row, "theirs")
        for record in records
        for row in reference_passages(record, margin, min_words)
    ]
    assert collect_sorted(
        passages_df, "doc_id", "passage", "first_word", "text", "kept"
    ) == sort_null_safe(expected)
    assert find_contamination(passages_df, items_df).filter("contaminated").isEmpty()


def test_clean_passages_searches_once_without_shuffle(spark):
    docs_df = spark.range(10).selectExpr("id AS doc_id", "string(id) AS text")
    plan = (
        clean_passages(docs_df, spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("findings("), plan.count("cut("), plan.count("Exchange")) == (
        1,
        1,
        0,
    )


def test_leak_summary_reports_matching_documents_per_item(spark):
    items_df = with_colliding_columns(spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA))
    findings_df = find_contamination(documents(spark, corpus() * 2), items_df)
    reference_rows = reference_contamination(corpus() * 2, BENCHMARK_ITEMS, 10)
    doc_ids_by_item = {
        item_id: [row[0] for row in reference_rows if str(item_id) in row[4]]
        for item_id, _ in BENCHMARK_ITEMS
        if item_id is not None
    }
    assert collect_sorted(
        summarize_leaked_items(findings_df, items_df),
        "item_id",
        "n_documents",
        "first_doc_id",
    ) == sort_null_safe(
        (item_id, len(doc_ids), min(doc_ids, default=None))
        for item_id, doc_ids in doc_ids_by_item.items()
    )
    assert summarize_leaked_items(findings_df, items_df.limit(0)).collect() == []


def test_handles_empty_documents_or_benchmark(spark):
    for operator in (find_contamination, clean_passages):
        assert (
            operator(
                documents(spark, []), spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)
            ).collect()
            == []
        )
    result_df = find_contamination(
        documents(spark, corpus()), spark.createDataFrame([], SCHEMA)
    )
    assert collect_sorted(result_df, *COLUMNS) == reference_contamination(
        corpus(), [], 10
    )


def test_templated_patterns_avoid_linear_bucket_scan():
    patterns = [
        b" question %d which of the following made up words is right " % i
        for i in range(20_000)
    ]
    content = b"filler".join(patterns[::500])
    searcher = WuManber(pa.array(patterns))
    candidate_batches = [
        starts
        for pattern_class in searcher._classes
        for starts, _ in pattern_class.candidates(wu_manber._ByteBuffer(content))
    ]
    assert len(candidate_batches) <= 5 and sum(map(len, candidate_batches)) == 40
    assert sorted(searcher.occurrences(content)[1]) == list(range(0, 20_000, 500))
