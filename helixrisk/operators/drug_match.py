"""Match free-text drug names to known names by exact, fuzzy or substring match.

Names are indexed by length and by character bigrams, with a padding marker at each end. The similarity ratio is 2M/T
for M matched characters and T total characters. Each of the T-2M unmatched characters breaks at most one of the M+1
bigrams along the match, so the two strings share at least 3M+1-T bigrams.

This allows prefix filtering (Chaudhuri et al., 2006; for the best match, Xiao et al., 2009). A query's bigrams are
ordered from least to most frequent. A name that lacks the first few can share only the rest, which gives an upper bound
on its ratio. Bigrams with a high bound are probed first, and their matches raise the threshold for the others, so a
misspelt name is resolved by its rare bigrams and is never joined to all the names that merely share its suffix.

Most remaining candidates have little else in common with the query. Each string therefore has two 64-bit bitmap
signatures, one for its characters and one for its bigrams (Sandes et al., 2020). A bit set on only one side implies a
mismatch, so counting those bits bounds a pair's ratio. This prunes most pairs inside the join. Each task scores the
rest in descending order of bound until none can reach its best ratio. The pruning causes no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, ifnull, lit, rank

from helixrisk.functions.expressions import literal, sql_literal_list
from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged

# Minimum Ratcliff-Obershelp ratio for a query to count as a misspelling of a known name.
MIN_RATIO = 0.72
# Roughly the ratio of a name with one wrong character in seven. The first pass searches for matches this close.
CLOSE_RATIO = 0.85
TIERS = ("blank", "exact", "similar", "substring", "none")
# Wildcard in the name column that matches every drug.
ANY_DRUG = ""

_LIST_KEY = ["gram", "name_length"]


def contenders(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score candidate pairs and yield those that reach the query's threshold.

    The input must be sorted by ``query`` and descending ``bound``. The threshold starts at ``bar`` and rises to the
    best ratio seen so far.
    """
    best_ratio = 0.0
    prev_query = None
    prev_name = None
    for batch in pairs:
        matches = []
        columns = (
            batch[column].to_pylist() for column in ("query", "name", "bound", "bar")
        )
        for query, name, upper_bound, threshold in zip(*columns, strict=True):
            if query != prev_query:
                best_ratio = threshold
                prev_query = query
                prev_name = None
            if upper_bound >= best_ratio and name != prev_name:
                ratio = SequenceMatcher(None, name, query, autojunk=False).ratio()
                prev_name = name
                if ratio >= best_ratio:
                    best_ratio = ratio
                    matches.append({"query": query, "name": name, "ratio": ratio})
        if matches:
            yield pa.RecordBatch.from_pylist(matches)


def _padded_sql(text: str) -> str:
    return f"concat('^', {text}, '$')"


def _bigrams_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s)(?=(..)).', 1)"


def _characters_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).', 0)"


def _signature_exprs(column: str) -> list[str]:
    """Build the ``<column>_letters`` and ``<column>_grams`` signatures. A repeated character sets a second bit."""
    char_bits = f"transform({_characters_sql(column)}, (letter, at) -> ascii(letter) + if(instr({column}, letter) > at, 0, 32))"
    bigram_bits = f"transform({_bigrams_sql(_padded_sql(column))}, gram -> hash(gram))"
    return [
        f"aggregate({bit_positions}, 0L, (bits, place) -> bits | shiftleft(1L, place & 63)) AS {column}_{suffix}"
        for suffix, bit_positions in {
            "letters": char_bits,
            "grams": bigram_bits,
        }.items()
    ]


def _ratio_upper_bound_sql(
    name_length: str, max_shared_bigrams: str, *max_matched_chars: str
) -> str:
    """Return SQL for an upper bound on the similarity ratio, given bounds on shared bigrams and matched characters."""
    total_length = f"(length(query) + {name_length})"
    return f"2D * least(({max_shared_bigrams} - 1 + {total_length}) DIV 3, {', '.join(max_matched_chars)}) / {total_length}"


def _filter_similar_pairs(pairs: DataFrame) -> DataFrame:
    """Return a subset of the pairs with ``ratio >= bar`` that includes all of each query's top-scoring ones."""
    upper_bound = _ratio_upper_bound_sql(
        "name_length",
        "length(query) + 1 - bit_count(query_grams & ~name_grams)",
        "length(query) - bit_count(query_letters & ~name_letters)",
        "name_length - bit_count(name_letters & ~query_letters)",
    )
    candidates = pairs.selectExpr(
        "query", "name", f"{upper_bound} AS bound", "bar"
    ).filter("bound >= bar")
    sorted_candidates = candidates.repartition("query").sortWithinPartitions(
        "query", desc("bound"), "name"
    )
    return sorted_candidates.mapInArrow(
        contenders, "query string, name string, ratio double"
    )


@dataclass(frozen=True)
class NameIndex:
    """Inverted index of names, keyed by n-gram (bigram or single character) and name length.

    ``entries`` holds the postings and ``lists`` holds the size of each posting list.
    """

    entries: DataFrame
    lists: DataFrame

    @classmethod
    def build(cls, names: DataFrame) -> "NameIndex":
        """Build the index from distinct ``name`` values."""
        with_signatures = names.selectExpr(
            "name", "length(name) AS name_length", *_signature_exprs("name")
        )
        entries = with_signatures.selectExpr(
            "*",
            f"explode(array_union({_bigrams_sql(_padded_sql('name'))}, {_characters_sql('name')})) AS gram",
        )
        return cls(entries, entries.groupBy(_LIST_KEY).agg(count("*").alias("size")))

    def probes(self, queries: DataFrame) -> DataFrame:
        """Return the posting lists that each ``query`` may need to probe.

        ``bound`` is an upper bound on the ratio of a name that is in the list but in none of the query's rarer lists.
        ``finds_fragments`` flags the list used for substring search: per name length, the list of the query's rarest
        n-gram, which holds every name that contains the query.
        """
        padded_grams = _bigrams_sql(_padded_sql("query"))
        unpadded_grams = f"if(length(query) = 1, array(query), {_bigrams_sql('query')})"
        with_signatures = queries.selectExpr("query", *_signature_exprs("query"))
        gram_counts = (
            with_signatures.selectExpr(
                "*",
                f"stack(2, false, {padded_grams}, true, {unpadded_grams}) AS (finds_fragments, grams)",
            )
            .selectExpr(
                *with_signatures.columns,
                "finds_fragments",
                "size(grams) AS n_grams",
                "explode(grams) AS gram",
            )
            .groupBy(*with_signatures.columns, "finds_fragments", "n_grams", "gram")
            .count()
        )
        frequency_window = Window.partitionBy(
            "query", "finds_fragments", "name_length"
        ).orderBy(desc("size"), "gram")

        def upper_bound_sql(max_shared_bigrams: str) -> str:
            return _ratio_upper_bound_sql(
                "name_length", max_shared_bigrams, "name_length", "length(query)"
            )

        return (
            skew_safe_join(gram_counts, self.lists, ["gram"])
            .filter(
                f"if(finds_fragments, name_length > length(query), {upper_bound_sql('n_grams')} >= {MIN_RATIO}D)"
            )
            .withColumn("remaining", F.sum("count").over(frequency_window))
            .withColumn(
                "bound",
                expr(f"if(finds_fragments, 0D, {upper_bound_sql('remaining')})"),
            )
            .filter(f"if(finds_fragments, remaining = n_grams, bound >= {MIN_RATIO}D)")
            .select(*with_signatures.columns, *_LIST_KEY, "bound", "finds_fragments")
        )

    def meet(self, probes: DataFrame) -> DataFrame:
        """Join each probe to every ``name`` in its posting list."""
        return skew_safe_join(probes, self.entries, _LIST_KEY)

    def near(self, queries: DataFrame) -> DataFrame:
        """Return each query's fuzzy matches (tier ``similar``, with a ``ratio``) and substring matches (``substring``).

        If the query's best ratio reaches :data:`MIN_RATIO`, the result includes every name with that ratio. Otherwise
        it includes every name that contains the query.
        """
        probes = staged(self.probes(queries))
        is_close = col("bound") >= CLOSE_RATIO
        first_pass_matches = staged(
            _filter_similar_pairs(
                self.meet(probes.filter(is_close).withColumn("bar", lit(MIN_RATIO)))
            )
        )
        best_ratios = first_pass_matches.groupBy("query").agg(
            F.max("ratio").alias("best")
        )
        remaining_probes = (
            probes.filter(~is_close)
            .join(best_ratios, "query", "left")
            .withColumn("bar", ifnull("best", lit(MIN_RATIO)))
        )
        fuzzy_matches = first_pass_matches.union(
            _filter_similar_pairs(self.meet(remaining_probes.filter("bound >= bar")))
        )
        substring_matches = self.meet(
            remaining_probes.filter("finds_fragments AND best IS NULL")
        ).filter("contains(name, query)")
        return fuzzy_matches.withColumn("tier", lit("similar")).unionByName(
            substring_matches.selectExpr("query", "name", "'substring' AS tier"),
            allowMissingColumns=True,
        )


def match_names(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Return the match ``tier`` and matched names for each query. Both inputs must be distinct and lower-cased.

    ``exact`` and ``similar`` return one name, ``substring`` returns every name that contains the query, and ``blank``
    and ``none`` return :data:`ANY_DRUG`.
    """
    exact_lookup = skew_safe_join(
        queries, names.selectExpr("name AS query", "name"), ["query"], "left"
    ).selectExpr(
        "query",
        "CASE WHEN query = '' THEN 'blank' WHEN name IS NULL THEN 'none' ELSE 'exact' END AS tier",
        f"coalesce(name, {literal(ANY_DRUG)}) AS name",
    )
    # Fuzzy matches are ranked by ratio and then by name; substring matches all tie, so all of them are kept.
    rank_window = Window.partitionBy("query").orderBy(
        expr(f"array_position(array({sql_literal_list(*TIERS)}), tier)"),
        expr("if(tier = 'similar', struct(ratio, name), NULL)").desc(),
    )
    candidates = exact_lookup.unionByName(
        NameIndex.build(names).near(exact_lookup.filter("tier = 'none'")),
        allowMissingColumns=True,
    )
    best_matches = candidates.withColumn("rank", rank().over(rank_window)).filter(
        "rank = 1"
    )
    return best_matches.select("query", "tier", "name").distinct()
