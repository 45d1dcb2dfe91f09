"""Streaming queries. Each runs its job until all available input is processed and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from helixrisk.queries.workspace import create_run
from helixrisk.streaming import genomes, literature, questions, scores


def stream_best_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each pair's highest-scoring prediction from the score stream."""
    return scores.track_best_predictions(*create_run(spark, data_dir)).finish()


def stream_daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each model's daily toxic rate, accuracy and log loss from the score stream."""
    return scores.track_daily_metrics(*create_run(spark, data_dir)).finish()


def stream_pair_literature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each pair's ordered PMIDs and strongest evidence from the curated evidence stream."""
    return literature.track_pair_literature(*create_run(spark, data_dir)).finish()


def stream_literature_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the publication metadata table as literature service responses arrive."""
    return literature.track_publication_metadata(*create_run(spark, data_dir)).finish()


def stream_vcf_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each VCF file's genes, variants and alleles as its lines arrive across micro-batches."""
    return genomes.track_signals(*create_run(spark, data_dir)).finish()


def stream_toxic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per genome and toxic pair as soon as a VCF line matches the pair's variant or allele."""
    return genomes.raise_toxic_alerts(*create_run(spark, data_dir)).finish()


def stream_vcf_file_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse VCF files as they land and return the findings."""
    return genomes.analyse_landing_genomes(*create_run(spark, data_dir)).finish()


def stream_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each chat question in the stream exactly once."""
    return questions.answer_continuously(*create_run(spark, data_dir)).finish()
