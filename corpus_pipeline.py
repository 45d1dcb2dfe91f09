"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return the
``documents`` columns and ignore extra columns, whatever their names; empty input yields empty output. Models are
trained on the stage's own input, excluding the standard 20% holdout of ids so that they can be evaluated afterwards.

``spark-submit corpus_pipeline.py TABLES OUT`` persists each stage's output under ``OUT`` and resumes interrupted runs.
"""

import argparse
import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from helixrisk.llm.language import fit_language_model, identify_languages
from helixrisk.llm.packing import tokenize_and_split, pack_pieces
from helixrisk.llm.queries import held_out, read_table
from helixrisk.llm.simhash_dedup import drop_near_duplicates
from helixrisk.llm.substring_dedup import remove_repeated_passages
from helixrisk.llm.toxicity import fit_toxicity_model, score_toxicity
from helixrisk.llm.vocabulary import read_vocabulary
from helixrisk.session import build_session
from helixrisk.sources.filesystem import fingerprint_files
from helixrisk.sources.published import publish_once, publish_report
from helixrisk.staging import new_staging_path, scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Operator arguments per stage. A published stage is recomputed when its own or an upstream stage's settings change.
SETTINGS = {
    "toxicity": {"max_examples": 16_000, "epochs": 2},
    "language_id": {"clusters": 4, "min_cosine_share": 0.5},
    "simhash_near_dedup": {"shingle_words": 3, "max_distance": 2},
    "substring_dedup": {"window": 20},
    "best_fit_packing": {"capacity": 2048},
}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. If there are no toxic labels, all are kept.

    Texts are scored without truncation, and null text is treated as empty. Duplicate rows are kept or dropped together.
    """
    model = fit_toxicity_model(
        docs,
        read_table(spark, sf_dir, "labels").filter(~held_out()),
        **SETTINGS["toxicity"],
    )
    return score_toxicity(docs, model).filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not similar to any learned language.

    Rows with a null ``lang`` may be kept. Texts are classified without truncation. Duplicate rows are kept or dropped
    together.
    """
    model = fit_language_model(docs.filter(~held_out()), **SETTINGS["language_id"])
    return (
        identify_languages(docs, model).filter("NOT rejected").select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Texts are fingerprinted without truncation. Null and empty texts are duplicates of each other, as are repeated rows.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), **SETTINGS["simhash_near_dedup"]
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that occur earlier, and recompute ``n_chars`` for the modified documents.

    Documents that become empty are kept. Texts are searched without truncation, and null text stays null. Duplicate
    rows are treated as one document and get the same edits.
    """
    deduplicated = remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS), **SETTINGS["substring_dedup"]
    )
    return deduplicated.withColumn(
        "n_chars", expr("if(n_removed > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence.

    Null text is treated as empty. Texts longer than a sequence are split into as many chunks as needed, and duplicate
    rows are packed separately.
    """
    chunks = tokenize_and_split(docs, read_vocabulary(), **SETTINGS["best_fit_packing"])
    packed = pack_pieces(chunks, **SETTINGS["best_fit_packing"]).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        staging_path = new_staging_path(spark, name)
        with scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(staging_path)
        docs = spark.read.schema(result.schema).parquet(staging_path)
    return docs


def _config_hash(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def publish_stages(spark: SparkSession, sf_dir: str, out: str) -> DataFrame:
    """Like :func:`run`, but publish each stage to ``out/<name>`` and the per-stage row counts to ``out/report``.

    A rerun skips stages already completed with the same documents, labels, tokenizer, settings and upstream stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = fingerprint_files(
        spark, [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")]
    )
    fingerprint = _config_hash(input_fingerprint, read_vocabulary().source)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        fingerprint = _config_hash(fingerprint, name, SETTINGS.get(name))
        with scratch(spark):
            docs = publish_once(
                spark, f"{out}/{name}", fingerprint, partial(stage, spark, docs, sf_dir)
            )
        row_counts[name] = docs.count()
    publish_report(spark, f"{out}/report", row_counts, fingerprint)
    return docs


def main() -> None:
    """Run :func:`publish_stages` on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for each stage's result and the report")
    args = parser.parse_args()
    publish_stages(build_session("corpus pipeline"), args.tables, args.out)


if __name__ == "__main__":
    main()
