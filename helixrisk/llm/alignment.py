"""Token alignment between two tokenizers over a corpus, as needed for cross-tokenizer model distillation.

Documents are grouped by their full text, so each distinct text is tokenized and aligned once. Its links are weighted by
its duplicate count, and its metrics are joined back to the documents on a text digest, so text is shuffled only once::

    aligned = staged(align_distinct_texts(docs, read_tokenizer_pair()))
    counts = count_linked_pairs(aligned)
    join_metrics_to_documents(docs, with_agreement_metrics(aligned, counts))
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    transform,
    unhex,
)

from helixrisk.llm.rows import passthrough_columns
from helixrisk.llm.texts import text_bytes
from helixrisk.llm.token_pairs import TokenAligner, TokenizerPair
from helixrisk.llm.workers import cache_per_worker
from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged

MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = """
    digest binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    pairs array<bigint>, repeats array<int>"""


def _text_digest(text: Column) -> Column:
    """Return the SHA-256 digest as a non-nullable column, so that a join does not recompute it for a null check."""
    return coalesce(unhex(sha2(text, 256)), lit(b""))


def align_distinct_texts(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row per distinct ``text``, with its SHA-256 ``digest``, its number of ``copies`` and its alignment.

    Tokenizer A encodes the text with a leading space, while B adds that space itself; neither uses special tokens. They
    produce ``n_a`` and ``n_b`` tokens. Each shared token boundary ends one of ``n_groups`` groups, whose ids are
    serialized in ``groups`` as ``a1,a2|b1;a3|b2,b3``. Two tokens that overlap by at least one byte form one of
    ``n_links`` links. ``pairs`` holds the distinct linked ids packed as ``a << 32 | b``, and ``repeats`` holds the
    number of links per pair.

    Null text is treated as empty and has no tokens, as does any text that either side's tokens fail to reconstruct.
    Texts are aligned without truncation. Duplicate rows count as copies, other columns are ignored, and empty input
    yields empty output.
    """
    get_aligner = cache_per_worker(docs.sparkSession, lambda: TokenAligner(tokenizers))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = get_aligner().align(batch["text"])
            yield pa.record_batch(
                {"digest": batch["digest"], "copies": batch["count"], **columns}
            )

    distinct_texts = docs.groupBy(text_bytes(docs).alias("text")).count()
    return distinct_texts.withColumn("digest", _text_digest(col("text"))).mapInArrow(
        align_batches, _ALIGNMENT_SCHEMA
    )


def parse_token_groups(groups: str = "groups") -> Column:
    """Parse serialized groups into an array of structs, with each tokenizer's ids in the arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        id_lists = split(group, r"\|")
        return struct(
            *(
                split(id_lists[i], ",").cast("array<int>").alias(side)
                for i, side in enumerate("ab")
            )
        )

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_linked_pairs(aligned: DataFrame) -> DataFrame:
    """Return a materialized table of linked ``a_id`` and ``b_id`` pairs, mapping one vocabulary onto the other.

    ``count`` is the number of documents in which the ``pair`` is linked. ``is_best`` marks the pairs with the highest
    count for their ``a_id``, including ties.
    """
    exploded_pairs = aligned.select(explode("pairs").alias("pair"), "copies")
    counts = staged(
        exploded_pairs.groupBy("pair").agg(F.sum("copies").alias("count"))
    ).selectExpr(
        "pair",
        "int(shiftright(pair, 32)) AS a_id",
        f"int(pair & {(1 << 32) - 1}) AS b_id",
        "count",
    )
    counts_with_max = skew_safe_join(
        counts, counts.groupBy("a_id").agg(F.max("count").alias("highest")), ["a_id"]
    )
    return staged(
        counts_with_max.selectExpr(*counts.columns, "count = highest AS is_best")
    )


def _join_pair_counts(
    links: DataFrame, counts: DataFrame, max_broadcast: int
) -> DataFrame:
    """Join links to their pair counts. The most frequent pairs are broadcast, so only rare ones need a shuffle."""
    pairs = counts.select("pair", "count", "is_best")
    count_bits = length(F.bin("count"))
    histogram = sorted(counts.groupBy(count_bits).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    max_rare_bits = max(
        (
            bits
            for (bits, _), total in zip(histogram, running_totals, strict=True)
            if total > max_broadcast
        ),
        default=0,
    )
    frequent_pairs = broadcast(pairs.filter(count_bits > max_rare_bits))
    joined = links.join(frequent_pairs, "pair")
    if max_rare_bits:
        unmatched_links = links.join(frequent_pairs, "pair", "left_anti")
        joined = joined.unionByName(
            skew_safe_join(
                unmatched_links, pairs.filter(count_bits <= max_rare_bits), ["pair"]
            )
        )
    return joined


def with_agreement_metrics(
    aligned: DataFrame, counts: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the link columns of materialized alignments with metrics of agreement with the corpus-wide ``counts``.

    ``n_best`` is the number of links whose pair is marked ``is_best``, and ``count_sum`` is the sum of the pair counts
    over all links. At most ``max_broadcast`` pairs are broadcast; this limit never affects the result.
    """
    links = aligned.select(
        "digest", "repeats", posexplode("pairs").alias("place", "pair")
    ).selectExpr("digest", "pair", "repeats[place] AS repeats")
    metrics = (
        _join_pair_counts(links, counts, max_broadcast)
        .groupBy("digest")
        .agg(
            expr("sum(if(is_best, repeats, 0)) AS n_best"),
            expr("sum(repeats * count) AS count_sum"),
        )
    )
    return (
        aligned.drop("pairs", "repeats")
        .join(metrics, "digest", "left")
        .fillna(0, ["n_best", "count_sum"])
    )


def join_metrics_to_documents(docs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join the per-text ``metrics`` to every row of ``docs`` on the text digest.

    Rows with a null or duplicate id are kept. Other columns pass through, unless ``metrics`` has a column of the same
    name, which replaces them.
    """
    keyed_docs = docs.select(
        *passthrough_columns(docs, *metrics.columns),
        _text_digest(text_bytes(docs)).alias("digest"),
    )
    return skew_safe_join(keyed_docs, metrics, ["digest"])
