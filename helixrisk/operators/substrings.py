"""Substring matching of a large term dictionary against texts, using only equi-joins."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from helixrisk.operators.findings import TokenSieve
from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged

ANCHOR_LENGTH = 4
# Maximum length of the term prefix used as the join key. Bounds the size of the row generated per text position.
PREFIX_LENGTH = 24


@dataclass(frozen=True)
class Dictionary:
    """Dictionary terms plus an index from each anchor (a term's leading characters) to its prefix lengths.

    Substrings are extracted only where an anchor matches and only at that anchor's prefix lengths, so cost scales with
    total text length rather than texts times terms. The dictionary never has to fit in memory.
    """

    terms: DataFrame
    anchors: DataFrame

    @classmethod
    def build(cls, terms: DataFrame) -> "Dictionary":
        """Index a table with a non-empty ``term`` column; its other columns are returned with every match."""
        staged_terms = staged(terms)
        prefix_length = least(length("term"), lit(PREFIX_LENGTH))
        anchor = left(
            "term", when(prefix_length >= ANCHOR_LENGTH, ANCHOR_LENGTH).otherwise(1)
        )
        return cls(
            staged_terms,
            staged(
                staged_terms.select(
                    anchor.alias("anchor"), prefix_length.alias("length")
                ).distinct()
            ),
        )

    def _positions(self, texts: DataFrame, key: str, text_column: str) -> DataFrame:
        """Return ``window`` and ``anchor`` for positions where a term may start, dropping the rest before any shuffle."""
        windows = regexp_extract_all(
            text_column, lit(f"(?s)(?=(.{{1,{PREFIX_LENGTH}}}))."), 1
        )
        anchors_expr = (
            f"stack(2, left(window, 1), left(window, {ANCHOR_LENGTH})) AS token"
        )
        positions = texts.select(key, explode(windows).alias("window")).selectExpr(
            "*", anchors_expr
        )
        bloom_filter = TokenSieve.of(self.anchors.selectExpr("anchor AS token"))
        return bloom_filter.narrow(positions).withColumnRenamed("token", "anchor")

    def with_matches(self, texts: DataFrame, key: str, text_column: str) -> DataFrame:
        """Add ``matches``, the dictionary entries whose term is a substring of ``text_column``.

        ``key`` must be unique per row. Only terms whose prefix matched are compared in full against the text.
        """
        prefixes = (
            skew_safe_join(
                self._positions(texts, key, text_column), self.anchors, ["anchor"]
            )
            .filter(col("length") <= length("window"))
            .select(key, left("window", col("length")).alias("head"))
        )
        entries = self.terms.select(
            substring("term", 1, PREFIX_LENGTH).alias("head"),
            struct("*").alias("entry"),
        )
        prefix_matches = (
            skew_safe_join(prefixes, entries, ["head"])
            .groupBy(key)
            .agg(collect_set("entry").alias("matches"))
        )
        full_matches = F.filter(
            "matches",
            lambda entry: (length(entry.term) <= PREFIX_LENGTH)
            | col(text_column).contains(entry.term),
        )
        return texts.join(prefix_matches, key, "left").withColumn(
            "matches", coalesce(full_matches, array())
        )
