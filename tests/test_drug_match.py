"""Test drug matching against an all-pairs ``difflib`` reference, and check that candidates are pruned."""

import random
from collections import Counter
from difflib import SequenceMatcher
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from helixrisk.operators.drug_match import (
    ANY_DRUG,
    MIN_RATIO,
    NameIndex,
    contenders,
    match_names,
)
from tests import brute_force
from tests.support import random_words, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def assert_matches_equal_difflib(spark, queries: set[str], names: set[str]) -> set[str]:
    """Assert that each query's tier and matched names equal the reference, and return the tiers seen."""
    matched_df = match_names(
        spark.createDataFrame([(query,) for query in queries], "query string"),
        spark.createDataFrame([(name,) for name in names], "name string"),
    )
    expected = {query: brute_force.match_drug(query, names) for query in queries}
    assert collect_tuples(matched_df) == sorted(
        (query, tier, name)
        for query, (tier, matched_names) in expected.items()
        for name in ([ANY_DRUG] if tier in ("blank", "none") else matched_names)
    )
    return {tier for tier, _ in expected.values()}


def add_typos(rng: random.Random, name: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", rng.choice(ascii_lowercase)])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize("letters", ["abc$é", "a^\n🙂", "aA!áb"])
def test_pruning_preserves_all_matches(spark, letters):
    rng = random.Random(5)
    names = random_words(rng, letters, 120, 12) | {"abcdefghijklmnop", "a" * 290}
    queries = random_words(rng, letters + "d", 500, 14) | {
        "",
        "abcdefghi",
        "a" * 300,
        "k",
        "jk",
        "z",
    }
    assert assert_matches_equal_difflib(spark, queries, names) == {
        "blank",
        "exact",
        "similar",
        "substring",
        "none",
    }


def test_finds_closer_or_tied_name_sharing_only_frequent_ngrams(spark):
    rng = random.Random(6)
    stems = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 18))) for _ in range(12)
    ]
    names = {
        add_typos(rng, stem, rng.randint(1, 5)) for stem in stems for _ in range(20)
    }
    queries = {
        add_typos(rng, stem, rng.randint(1, 7)) for stem in stems for _ in range(40)
    }
    assert {"similar", "none"} <= assert_matches_equal_difflib(spark, queries, names)


def test_shared_suffix_does_not_inflate_candidate_pairs(spark, monkeypatch):
    candidate_counts = Counter()
    original_meet = NameIndex.meet

    def counting_meet(index: NameIndex, probes: DataFrame) -> DataFrame:
        pairs_df = original_meet(index, probes)
        candidate_counts.update(query for (query,) in collect_tuples(pairs_df, "query"))
        return pairs_df

    monkeypatch.setattr(NameIndex, "meet", counting_meet)
    rng = random.Random(7)
    names = sorted(
        {
            "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 9))) + "umab"
            for _ in range(3_000)
        }
    )
    typos = {name[:2] + "0" + name[3:] for name in rng.sample(names, 25)}
    substrings = {name[-6:-2] for name in rng.sample(names, 10)}
    tiers = assert_matches_equal_difflib(
        spark, typos | substrings | {"012345678b"}, set(names)
    )
    assert tiers == {"similar", "substring", "none"}
    assert (
        set(candidate_counts) == typos | substrings
        and max(candidate_counts.values()) < len(names) / 20
    )


def test_misspelled_name_is_scored_against_few_similar_names(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    def counting_matcher(*args, **kwargs) -> SequenceMatcher:
        comparison_count.add(1)
        return SequenceMatcher(*args, **kwargs)

    monkeypatch.setattr(
        "helixrisk.operators.drug_match.SequenceMatcher", counting_matcher
    )
    rng = random.Random(8)
    syllables = [consonant + vowel for consonant in "bdlmrt" for vowel in "aeio"]
    names = sorted(
        {"".join(rng.choices(syllables, k=3)) + "statin" for _ in range(1_500)}
    )
    typos = {name[:2] + "x" + name[3:] for name in rng.sample(names, 20)}
    assert assert_matches_equal_difflib(spark, typos, set(names)) == {"similar"}
    num_similar_pairs = sum(
        SequenceMatcher(None, name, typo).ratio() >= MIN_RATIO
        for name in names
        for typo in typos
    )
    assert len(typos) <= comparison_count.value < num_similar_pairs / 10


def test_threshold_persists_across_batches_and_resets_per_query():
    pairs = [
        ("abcd", "abcde", 0.9),
        ("abcd", "abcde", 0.9),
        ("abcd", "abcdf", 8 / 9),
        ("abcd", "abcx", 0.75),
    ]
    pairs.append(("abcy", "abcx", 0.75))
    records = [
        {"query": query, "name": name, "bound": bound, "bar": MIN_RATIO}
        for query, name, bound in pairs
    ]
    result = pa.Table.from_batches(
        contenders(pa.RecordBatch.from_pylist([record]) for record in records)
    )
    assert result.to_pydict() == {
        "query": ["abcd", "abcd", "abcy"],
        "name": ["abcde", "abcdf", "abcx"],
        "ratio": [8 / 9, 8 / 9, 0.75],
    }
