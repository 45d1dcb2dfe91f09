"""Tests for URL rule matching and the underlying Bloom filter cascade. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from helixrisk.llm import queries, url_filter
from helixrisk.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from helixrisk.llm.url_filter import classify_urls
from tests.llm.corpus import sort_null_safe, collect_sorted, with_colliding_columns

RULES = [
    *queries.URL_RULES,
    ("allow", "A.TIE.org", None),
    ("block", "tie.org", "xy"),
    ("allow", "both.org", "/"),
    ("block", "both.org", "/"),
    ("block", None, "/"),
    ("maybe", "org", "/"),
]
LONG_HOST = "a." * 20_000 + "net"
# Maps each URL to its expected (host, path, rule, verdict).
EXPECTED_VERDICTS = {
    "https://Example.COM/en/a?x=/b#c": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/a": ("notexample.com", "/en/a", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/a": ("example.com", "/EN/a", "com/", "allow"),
    "http://example.com?to=http://b.net/es/": ("example.com", "", None, "allow"),
    "x://net/fr/\né": ("net", "/fr/\né", "net/fr/", "block"),
    "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
    "http://a.tie.org/xyz": ("a.tie.org", "/xyz", "a.tie.org/", "allow"),
    "http://b.tie.org/xyz": ("b.tie.org", "/xyz", "tie.org/xy", "block"),
    "http://both.org/": ("both.org", "/", "both.org/", "block"),
    f"http://{LONG_HOST}/es/": (LONG_HOST, "/es/", "net/es/", "block"),
    "file:///es/": ("", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_rules_df(spark, rules):
    return spark.createDataFrame(rules, "verdict string, host string, path string")


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0], ids=["cascade", "join"])
def test_longest_matching_rule_takes_precedence(spark, max_bytes):
    pages_df = with_colliding_columns(
        spark.createDataFrame(
            [(None, url) for url in EXPECTED_VERDICTS] * 2, "page_id int, url string"
        )
    )
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, RULES), max_cascade_bytes=max_bytes
    )
    assert collect_sorted(
        classified_df, "url", "host", "path", "rule", "verdict", "keys"
    ) == sort_null_safe(
        [(url, *expected, "theirs") for url, expected in EXPECTED_VERDICTS.items()] * 2
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert ("Join" in plan or "Exchange" in plan) == (max_bytes == 0)


def reference_verdict(url: str, rules: list[tuple[str, str, str]]) -> tuple:
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for verdict, rule_host, prefix in rules
        if f".{host.lower()}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return url, host.lower(), path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize(
    "slots", [url_filter.MAX_HOST_SLOTS, 1], ids=["hosts apart", "all hosts collide"]
)
def test_random_rules_match_reference_implementation(spark, monkeypatch, slots):
    monkeypatch.setattr(url_filter, "MAX_HOST_SLOTS", slots)
    rng = random.Random(1)

    def random_host_and_path(labels: list[str], depth: int) -> tuple[str, str]:
        return ".".join(rng.choices(labels, k=rng.randint(1, depth))), "".join(
            rng.choices("/xy", k=depth)
        )

    host_paths = [
        random_host_and_path(["a", "b", "ab"], rng.randint(1, 3)) for _ in range(60)
    ]
    rules = [
        (rng.choice(["allow", "block"]), host, f"/{path}") for host, path in host_paths
    ]
    urls = [
        "http://"
        + rng.choice("////?#").join(random_host_and_path(["a", "B", "ab", "c"], 4))
        for _ in range(1_500)
    ]
    classified_df = classify_urls(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        create_rules_df(spark, rules),
    )
    expected = [reference_verdict(url, rules) for url in urls]
    assert len({row[3] for row in expected}) > 20 and collect_sorted(
        classified_df, *classified_df.columns
    ) == sort_null_safe(expected)


def test_lookup_keys_per_url_stay_bounded_with_many_rule_path_lengths(
    spark, monkeypatch
):
    universe_sizes = []

    def build_cascade_spy(keys, universe, max_bytes):
        universe_sizes.append(universe.count())
        return build_cascade(keys, universe, max_bytes)

    monkeypatch.setattr(url_filter, "build_cascade", build_cascade_spy)
    rng = random.Random(2)
    hosts = [f"{'sub.' * rng.randrange(4)}site{i}.org" for i in range(1_000)]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), "/" + "p" * (i % 200))
        for i in range(2_000)
    ]
    urls = [
        f"http://www.{rng.choice(hosts)}/{'p' * rng.randrange(250)}q"
        for _ in range(600)
    ]
    classified_df = classify_urls(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        create_rules_df(spark, rules),
    )
    assert collect_sorted(classified_df, *classified_df.columns) == sort_null_safe(
        reference_verdict(url, rules) for url in urls
    )
    assert universe_sizes[0] < 6 * len(urls)


def test_multi_level_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).selectExpr("id", "concat('host', id) AS key")
    cascade = build_cascade(universe_df.filter("id % 10 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 6_000
    is_member = cascade.contains(pa.array([f"host{i}" for i in range(60_000)]))
    assert is_member.tolist() == [i % 10 == 0 for i in range(60_000)]


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([("http://a.com/",)], "url string")
    assert collect_sorted(
        classify_urls(pages_df, create_rules_df(spark, []), default="block"),
        "rule",
        "verdict",
    ) == [(None, "block")]
    assert (
        classify_urls(pages_df.limit(0), create_rules_df(spark, RULES)).collect() == []
    )
