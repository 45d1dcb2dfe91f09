"""Queries that run each corpus operator on its full table with production settings, given (spark, data_dir).

Token ids and texts are reported as checksums, so that two runs can be compared without storing a copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from helixrisk.llm.alignment import (
    align_distinct_texts,
    count_linked_pairs,
    join_metrics_to_documents,
    with_agreement_metrics,
)
from helixrisk.llm.bpe import decode_documents, encode_documents
from helixrisk.llm.collocations import mine_collocations, top_collocations
from helixrisk.llm.decontamination import find_contamination
from helixrisk.llm.embedding_dedup import find_near_duplicate_vectors
from helixrisk.llm.hamming import fingerprint_to_hex
from helixrisk.llm.language import fit_language_model, identify_languages
from helixrisk.llm.packing import tokenize_and_split, pack_pieces
from helixrisk.llm.sharding import shard_documents
from helixrisk.llm.simhash_dedup import find_near_duplicate_groups
from helixrisk.llm.substring_dedup import remove_repeated_passages
from helixrisk.llm.token_pairs import read_tokenizer_pair
from helixrisk.llm.toxicity import fit_toxicity_model, score_toxicity
from helixrisk.llm.url_filter import ALLOW, BLOCK, classify_urls
from helixrisk.llm.vocabulary import read_vocabulary
from helixrisk.staging import staged

SHARDS = 24
COLLOCATIONS_PER_LANGUAGE = 2000
# Crawl filter rules as (verdict, host, path).
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values held out from training. Null ids are never held out."""
    return expr("crc32(cast(doc_id AS string)) % 5 <=> 0")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), read_vocabulary()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, thresholded at 0.5 (``predicted``) and per language (``rejected``)."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    ``grown_shard`` is null because shards balanced by bytes guarantee no assignment when the shard count grows.
    """
    return shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the crawl rule that determined it."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that passage deduplication removes from each document, and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its score, and whether it was rejected as matching no language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = read_vocabulary()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).selectExpr(
        "doc_id",
        "cast(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring bigrams and trigrams per language, with the counts used to score them."""
    ranked = top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")),
        COLLOCATIONS_PER_LANGUAGE,
    )
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of those item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent its links are in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = expr("if(n_groups = 0, '', sha2(groups, 256))")
    texts = align_distinct_texts(docs, read_tokenizer_pair())
    aligned = staged(texts.withColumn("groups_sha256", digest).drop("groups"))
    doc_metrics = join_metrics_to_documents(
        docs, with_agreement_metrics(aligned, count_linked_pairs(aligned))
    )
    return doc_metrics.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
