"""URL allowlist and blocklist matching, using Bloom filter cascades to avoid joining or shuffling the pages.

A rule is a host plus a path prefix, such as ``example.com/en/``. The *candidate keys* of a URL are the rules that would
match it: its host or a parent domain, followed by a prefix of its path. The cascades are built over the candidate keys
of all pages, so lookups are exact for those pages.

A large rule list has paths of every length, but only a few per host. Hosts are therefore hashed into a bounded table of
path-length bitmasks, and prefixes are generated only at those lengths. A hash collision can add a candidate key but
never drops one.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    expr,
    flatten,
    least,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from helixrisk.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLargeError,
    build_cascade,
)
from helixrisk.llm.rows import nest_row, constant, unnest_row, with_struct_fields
from helixrisk.llm.workers import cache_per_worker
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import first_per_key
from helixrisk.staging import staged

ALLOW, BLOCK = "allow", "block"
# Caps the path-length table, which is collected to the driver and embedded in the query plan. Each slot is 8 bytes.
MAX_HOST_SLOTS = 1 << 16

_SLOTS_PER_RULE = 16
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _n_labels(host: str) -> Column:
    return size(split(host, r"\."))


def _build_rule_table(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate valid rules into rows of ``key``, ``host``, path ``length`` and a ``blocks`` flag."""
    valid_rules = rules.filter(
        col("host").rlike(r"\A[^/]+\z") & col("verdict").isin(ALLOW, BLOCK)
    )
    host = _lower_ascii(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^/?", "/")
    by_rule = valid_rules.groupBy(
        concat(host, path).alias("key"),
        host.alias("host"),
        F.length(path).alias("length"),
    )
    return staged(by_rule.agg(bool_or(col("verdict") == BLOCK).alias("blocks")))


def _build_path_length_filter(
    rules: DataFrame, num_slots: int
) -> Callable[[Column], Column]:
    """Return a lookup from host to a bitmask of its rules' path lengths modulo 64. Collisions may set extra bits."""

    def hash_slot(host: Column) -> Column:
        return pmod(F.hash(host), lit(num_slots))

    masks = dict(
        rules.groupBy(hash_slot(col("host")))
        .agg(expr("bit_or(shiftleft(1L, length % 64))"))
        .collect()
    )
    mask_table = constant(
        [masks.get(slot, 0) for slot in range(num_slots)], "array<bigint>"
    )
    return lambda host: mask_table[hash_slot(host)]


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Return a URL's candidate rule keys, sorted by key length and then host length, both descending."""
    n_rules, max_labels, max_path_length = rules.agg(
        count("*"), F.max(_n_labels("host")), F.max("length")
    ).first()
    get_length_mask = _build_path_length_filter(
        rules, min(MAX_HOST_SLOTS, 1 + _SLOTS_PER_RULE * n_rules)
    )

    def build_domain(n_labels: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -n_labels)
        return struct(domain.alias("domain"), get_length_mask(domain).alias("lengths"))

    def build_candidates(host: Column) -> Column:
        def build_candidate(length: Column) -> Column:
            key = concat(host["domain"], left(col("path"), length))
            return struct(
                F.length(key).alias("length"),
                F.length(host["domain"]).alias("own"),
                key.alias("key"),
            )

        prefix_lengths = sequence(
            lit(0), least(F.length("path"), lit(max_path_length or 0))
        )
        return transform(
            F.filter(
                prefix_lengths,
                lambda length: bit_get(host["lengths"], length % 64) == 1,
            ),
            build_candidate,
        )

    domains = transform(
        sequence(lit(1), least(_n_labels("host"), lit(max_labels or 1))), build_domain
    )
    candidate_domains = F.filter(domains, lambda host: host["lengths"] != 0)
    return sort_array(
        flatten(transform(candidate_domains, build_candidates)), asc=False
    )["key"]


def _match_by_cascade(urls: DataFrame, rules: DataFrame, max_bytes: int) -> DataFrame:
    rule_cascade = build_cascade(
        rules, urls.select(explode_outer("keys").alias("key")), max_bytes
    )
    block_cascade = build_cascade(rules.filter("blocks"), rules, max_bytes)
    get_cascades = cache_per_worker(
        urls.sparkSession, lambda: (rule_cascade, block_cascade)
    )

    @arrow_udf("rule string, blocks boolean")
    def find_first_match(keys: pa.Array) -> pa.Array:
        rule_filter, block_filter = get_cascades()
        flat_keys = keys.flatten()
        hits = np.flatnonzero(rule_filter.contains(flat_keys))
        matched_rows, first_hits = np.unique(
            pc.list_parent_indices(keys).to_numpy()[hits], return_index=True
        )
        matched_keys = flat_keys.take(hits[first_hits])
        matches = pa.StructArray.from_arrays(
            [matched_keys, pa.array(block_filter.contains(matched_keys))],
            ["rule", "blocks"],
        )
        return matches.take(
            pc.index_in(np.arange(len(keys)), pa.array(matched_rows, pa.int64()))
        )

    return with_struct_fields(urls, find_first_match("keys"))


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    candidates = (
        urls.select("keys")
        .distinct()
        .selectExpr("keys", "posexplode(keys) AS (place, key)")
    )
    best_matches = first_per_key(
        skew_safe_join(candidates, rules, ["key"]), ["keys"], ["place"]
    )
    return skew_safe_join(
        urls, best_matches.selectExpr("keys", "key AS rule", "blocks"), ["keys"], "left"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. Ties in rule length go to the longer host, and a rule listed as both allow
    and block resolves to block. A null rule path becomes ``/`` and a missing leading slash is added. Rules with an
    invalid host or unknown verdict are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is the text from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path follows
    it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``, and an empty path matches no rule. All
    rows are preserved, including duplicates, and empty input gives empty output. If the filters would exceed
    ``max_cascade_bytes`` (on the order of a hundred million rules by default), matching falls back to a join with the
    same result. Other columns are preserved, but output columns overwrite existing columns of the same name.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    rule_table = _build_rule_table(rules)
    urls = nest_row(pages, host=_lower_ascii(host), path=path).withColumn(
        "keys", _candidate_rule_keys(rule_table)
    )
    try:
        matched = _match_by_cascade(urls, rule_table, max_cascade_bytes)
    except CascadeTooLargeError:
        matched = _match_by_join(urls, rule_table)
    verdict = when(col("blocks"), BLOCK).when(~col("blocks"), ALLOW).otherwise(default)
    return unnest_row(
        matched, host=col("host"), path=col("path"), rule=col("rule"), verdict=verdict
    )
