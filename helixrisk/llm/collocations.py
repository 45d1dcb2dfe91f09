"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from helixrisk.llm.phrases import PhraseMiningConfig, find_frequent_phrases
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import top_n_per_key
from helixrisk.staging import staged

SCORE_SCALE = 1_000_000
# Number of partial top-N lists that one task merges in each ranking round.
RANKING_FAN_IN = 8


def _drop_subsumed_phrases(
    phrases_df: DataFrame, longer_df: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Drop phrases subsumed by a phrase one word longer.

    Counts never increase as a phrase is extended, so even longer phrases do not need to be checked.
    """
    subphrases_expr = "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    extension_counts_df = (
        longer_df.selectExpr("lang", f"explode({subphrases_expr}) AS phrase", "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    joined_df = phrases_df.join(extension_counts_df, ["lang", "phrase"], "left")
    return joined_df.filter(
        isnull("longer") | (100 * col("longer") < subsumption_percent * col("count"))
    ).drop("longer")


def _score_by_weakest_split(
    phrases_df: DataFrame, n_words: int, dfs_by_length: Sequence[DataFrame]
) -> DataFrame:
    """Score phrases of ``n_words`` words by their lowest-scoring split.

    Every part of a frequent phrase is also frequent, so the tables of shorter phrases contain all the parts.
    """
    df = phrases_df.selectExpr("lang", "phrase", "count AS a")
    split_exprs = []
    for split in range(1, n_words):
        for count_col, signed_length in {
            f"l{split}": split,
            f"r{split}": split - n_words,
        }.items():
            parts_df = df.withColumn(
                "part", substring_index("phrase", " ", signed_length)
            )
            counts_df = dfs_by_length[abs(signed_length)].selectExpr(
                "lang", "phrase AS part", f"count AS {count_col}"
            )
            df = skew_safe_join(parts_df, counts_df, ["lang", "part"]).drop("part")
        score_expr = f"(cast(a AS decimal(38)) * a * {SCORE_SCALE}) DIV (cast(l{split} AS decimal(38)) * r{split})"
        split_exprs.append(
            f"struct({score_expr} AS score, {split} AS cut, l{split} AS l, r{split} AS r)"
        )
    return df.selectExpr(
        "lang",
        "phrase",
        "a",
        f"inline(array(array_min(array({', '.join(split_exprs)}))))",
    )


def score_collocations(
    frequent_df: DataFrame, subsumption_percent: int = 50
) -> DataFrame:
    """Score the materialized output of :func:`find_frequent_phrases`.

    Returns the columns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. ``a`` is the phrase count and
    ``n`` is the language's total word count. Splitting a phrase in two gives parts with counts ``l`` and ``r`` and the
    exact score ``floor(SCORE_SCALE * a * a / (l * r))``. The lowest-scoring split is used, with ties going to the
    earliest. A phrase is dropped if a longer frequent phrase contains it and has at least ``subsumption_percent``
    percent of its count, even if that longer phrase is itself dropped.
    """
    (max_length,) = frequent_df.selectExpr("greatest(max(n_words), 2)").first()
    dfs_by_length = [
        frequent_df.filter(col("n_words") == n_words)
        for n_words in range(max_length + 1)
    ]
    # Totals and unigrams are small. Materialize them separately so Spark can tell whether they can be broadcast.
    dfs_by_length[:2] = map(staged, dfs_by_length[:2])
    pruned_dfs = [
        _drop_subsumed_phrases(*dfs_by_length[length : length + 2], subsumption_percent)
        for length in range(2, max_length)
    ]
    scored_dfs = (
        _score_by_weakest_split(df, length, dfs_by_length)
        for length, df in enumerate([*pruned_dfs, dfs_by_length[max_length]], 2)
    )
    with_totals_df = skew_safe_join(
        reduce(DataFrame.union, scored_dfs),
        dfs_by_length[0].selectExpr("lang", "count AS n"),
        ["lang"],
    )
    return with_totals_df.select("lang", "phrase", "a", "l", "r", "n", "score")


def mine_collocations(
    docs: DataFrame,
    config: PhraseMiningConfig | None = None,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Find all collocations per language in ``docs``. See :func:`score_collocations` for the output schema.

    A null ``lang`` is treated as ``und`` and a null ``text`` as empty. Texts are never truncated, duplicate rows are
    counted separately, other columns are ignored regardless of their names, and empty input gives empty output.
    """
    return score_collocations(
        staged(find_frequent_phrases(docs, config)), subsumption_percent
    )


def top_collocations(collocations_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` collocations per language with their ``rank``, by score, count, then phrase byte order.

    The data may be skewed towards one language, so rows are first ranked within salted groups, with as many salts as
    shuffle partitions. Later rounds merge up to :data:`RANKING_FAN_IN` groups at a time until one remains.
    """
    order_by = [desc("score"), desc("a"), asc("phrase")]
    n_salts = int(collocations_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = collocations_df.withColumn(
        "salt", pmod(xxhash64("phrase"), lit(n_salts))
    )
    while n_salts > 1:
        ranked_df = top_n_per_key(salted_df, ["lang", "salt"], order_by, limit)
        salted_df = ranked_df.withColumn("salt", expr(f"salt DIV {RANKING_FAN_IN}"))
        n_salts = -(-n_salts // RANKING_FAN_IN)
    return top_n_per_key(salted_df.drop("salt"), ["lang"], order_by, limit)
