"""Test ranking, connected components and dictionary search against brute force across multiple partitions."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc

from helixrisk.operators.components import connected_components
from helixrisk.operators.ranking import with_running_totals, with_row_number
from helixrisk.operators.substrings import PREFIX_LENGTH, Dictionary
from tests.support import random_words, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_carry_across_partitions_of_a_hot_key(spark):
    rng = random.Random(2)
    records = [
        (rng.choice(["hot"] * 12 + list("abxyz")), position, rng.randint(0, 9))
        for position in range(600)
    ]
    totals, expected = Counter(), []
    for key, position, amount in reversed(records):
        totals[key] += amount
        expected.append((key, position, amount, totals[key]))
    df = spark.createDataFrame(records, "key string, place int, amount int")
    assert collect_tuples(
        with_running_totals(df, ["key"], [desc("place")], {"total": col("amount")})
    ) == sorted(expected)


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_without_partition_key_are_consecutive(spark, size):
    assert collect_tuples(
        with_row_number(spark.range(size), [], ["id"], "position")
    ) == [(i, i + 1) for i in range(size)]


@pytest.mark.parametrize("edges_per_merge", [1, 1_000])
def test_connected_components_handle_long_chain_star_and_self_loops(
    spark, edges_per_merge
):
    rng = random.Random(3)
    chain = [f"c{i}" for i in rng.sample(range(100, 200), 100)]
    leaves = [f"l{i}" for i in range(100, 300)]
    edges = [
        *pairwise(chain),
        *(("star", leaf) for leaf in leaves),
        ("x", "x"),
        ("y", "é"),
        ("é", "é"),
    ]
    expected = (
        dict.fromkeys(chain, "c100")
        | dict.fromkeys(["star", *leaves], "l100")
        | {"x": "x", "y": "y", "é": "y"}
    )
    result = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_merge
    )
    assert collect_tuples(result) == sorted(expected.items())


def test_dictionary_matches_brute_force_substring_search(spark):
    rng = random.Random(4)
    terms, texts = random_words(rng, "ab \n🙂", 150, 7), random_words(
        rng, "ab \n🙂", 60, 40
    )
    terms |= {
        text[1:] + suffix
        for text in texts
        for suffix in ("", "a")
        if len(text) > PREFIX_LENGTH
    } | {"b" * 5000}
    dictionary = Dictionary.build(
        spark.createDataFrame([(term,) for term in terms], "term string")
    )
    df = spark.createDataFrame(
        [(text, text) for text in ["?", *texts]], "key string, text string"
    )
    result = dictionary.with_matches(df, "key", "text")
    assert (
        f"{{1,{PREFIX_LENGTH}}}"
        in result._jdf.queryExecution().optimizedPlan().toString()
    )
    assert {
        row.key: sorted(match.term for match in row.matches) for row in result.collect()
    } == {
        text: sorted(term for term in terms if term in text) for text in ["?", *texts]
    }
