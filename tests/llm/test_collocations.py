"""Tests for phrase mining and collocation scoring, using brute-force n-gram counts as the reference."""

import re
from collections import Counter

import pytest

from helixrisk.llm.collocations import (
    mine_collocations,
    score_collocations,
    top_collocations,
)
from helixrisk.llm.phrases import (
    PhraseMiningConfig,
    count_candidate_phrases,
    find_frequent_phrases,
    compute_local_supports,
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

COLUMNS = ("lang", "phrase", "a", "l", "r", "n", "score")


def corpus() -> list[dict]:
    suffixes = [
        "New York City. new\tyork, NEW YORK city!",
        "san juan; juan san: ÉCOLE normale\x0bsup\x0cécole normale sup\r",
        "la la la la? z\x00z no break z\x00z",
        "\U0001f642 tie. ￮ tie",
    ]
    regular_docs = [
        document(i, f"{generate_text(i, 40, lang or 'aa')} {suffixes[i % 4]}", lang)
        for lang in ("aa", "bb", None)
        for i in range(60)
    ]
    return [
        *regular_docs,
        *edge_case_documents(),
        *[document(1, "joined with null", "und")] * 10,
        document(2, "?! .", "empty"),
    ]


def reference_counts(records: list[dict], max_words: int) -> Counter:
    counts = Counter()
    for record in records:
        lang = "und" if record["lang"] is None else record["lang"]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (record["text"] or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + size]))
                    for i in range(len(words) - max(size, 1) + 1)
                )
    return counts


def reference_collocations(
    records: list[dict], config: PhraseMiningConfig
) -> list[tuple]:
    counts = reference_counts(records, config.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), phrase_count in candidates.items()
        for subphrase in (
            words[i : i + size]
            for size in range(2, len(words))
            for i in range(len(words) - size + 1)
        )
        if 100 * phrase_count >= 50 * counts[lang, subphrase]
    }
    collocations = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        scores = [
            1_000_000 * count * count // (left * right) for left, right in split_counts
        ]
        collocations.append(
            (
                lang,
                " ".join(words),
                count,
                *split_counts[scores.index(min(scores))],
                counts[lang, ()],
                min(scores),
            )
        )
    return collocations


@pytest.mark.parametrize(
    "mining",
    [
        PhraseMiningConfig(),
        PhraseMiningConfig(chunk_bytes=4000),
        PhraseMiningConfig(4, max_words=5, shards=7, chunk_bytes=9000),
    ],
    ids=["one slice", "many slices", "more shards than the support"],
)
def test_collocations_match_brute_force(spark, mining):
    result_df = mine_collocations(
        with_colliding_columns(documents(spark, corpus())), mining
    )
    assert collect_sorted(result_df, *COLUMNS) == sort_null_safe(
        reference_collocations(corpus(), mining)
    )


def test_counts_are_unchanged_when_blocks_are_regrouped_twice(spark, monkeypatch):
    monkeypatch.setattr("helixrisk.llm.sightings.MAX_FAN_OUT", 3)
    records = corpus()[:180]
    counts = [
        (lang, " ".join(words), count)
        for (lang, words), count in reference_counts(records, 3).items()
    ]
    result_df = find_frequent_phrases(
        documents(spark, records), PhraseMiningConfig(chunk_bytes=1000)
    )
    assert collect_sorted(result_df, "lang", "phrase", "count") == sort_null_safe(
        row for row in counts if row[2] >= 10
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("_narrowed")
        == 3
    )


def test_ranks_break_ties_by_count_and_byte_order(spark, many_partitions):
    scored = sorted(
        reference_collocations(corpus(), PhraseMiningConfig()),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    by_language = (
        [row for row in scored if row[0] == lang] for lang in ("aa", "bb", "und")
    )
    expected = [
        (rank, *row) for rows in by_language for rank, row in enumerate(rows[:8], 1)
    ]
    top_df = top_collocations(mine_collocations(documents(spark, corpus())), 8)
    assert {"￮ tie", "\U0001f642 tie"} <= {row[2] for row in expected} and len(
        expected
    ) < len(scored)
    assert collect_sorted(top_df, "rank", *COLUMNS) == sort_null_safe(expected)


def test_candidates_include_evenly_sharded_phrase_and_prune_rare_phrases(spark):
    records = [
        document(i, f"{generate_text(i, 300)} {'thin spread' * (i % 3 == 0)}")
        for i in range(30)
    ]
    counts = {
        (lang, " ".join(words)): count
        for (lang, words), count in reference_counts(records, 3).items()
    }
    candidates = collect_sorted(
        count_candidate_phrases(
            documents(spark, records), PhraseMiningConfig(chunk_bytes=1000)
        ),
        "phrase",
        "count",
    )
    assert ("thin spread", 10) in candidates and all(
        counts["aa", phrase] == count for phrase, count in candidates
    )
    assert sum(count >= 10 for _, count in candidates) == sum(
        count >= 10 for count in counts.values()
    )
    assert len(candidates) < len(counts) / 20


def test_local_supports_are_proportional_and_cannot_miss_a_frequent_phrase():
    assert compute_local_supports({0: 100, 1: 100, 2: 100}, 10) == {0: 4, 1: 4, 2: 4}
    for sizes in ([1], [5, 5], [1, 10**15], [3, 3, 4], [1] * 40):
        assert (
            sum(
                support - 1
                for support in compute_local_supports(
                    dict(enumerate(sizes)), 10
                ).values()
            )
            < 10
        )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15 - 1
    left = 10**15 - 1
    right = 10**15
    phrase_rows = [
        ("aa", "", 0, 10**16),
        ("aa", "x", 1, left),
        ("aa", "y", 1, right),
        ("aa", "x y", 2, count),
    ]
    phrases_df = spark.createDataFrame(
        phrase_rows, "lang string, phrase string, n_words int, count bigint"
    )
    assert collect_sorted(score_collocations(phrases_df), *COLUMNS) == [
        ("aa", "x y", count, left, right, 10**16, 999_999)
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " . "]], ids=["no rows", "no words"])
def test_corpus_without_words_returns_no_phrases(spark, texts):
    docs_df = documents(spark, [document(1, text) for text in texts])
    assert (
        find_frequent_phrases(docs_df).collect()
        == top_collocations(mine_collocations(docs_df), 5).collect()
        == []
    )
