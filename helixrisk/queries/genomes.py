"""Genome queries: VCF records, extracted signals, findings and cohort statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from helixrisk.functions.dates import utc_midnight
from helixrisk.operators import cohort, findings, signals
from helixrisk.operators.payload import build_core_payload
from helixrisk.plans import analysis, prepared
from helixrisk.queries.release import RESCORING_DAY
from helixrisk.queries.workspace import create_run
from helixrisk.sources.tables import Inputs


def _read_vcf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("vcf_lines")


def vcf_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse VCF lines into variant records, accepting space-delimited files and dropping malformed lines."""
    return signals.parse_distinct_records(_read_vcf_lines(spark, data_dir))


def vcf_gene_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the genes annotated in each VCF file, supporting all common annotation formats."""
    return signals.signals(_read_vcf_lines(spark, data_dir), ["gene"]).select(
        "upload_id", col("token").alias("gene")
    )


def vcf_variant_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every representation of the variants in each VCF file: ids, coordinates and base changes."""
    return signals.signals(_read_vcf_lines(spark, data_dir), ["variant"]).drop("kind")


def vcf_allele_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the star alleles reported in each VCF file."""
    return signals.signals(_read_vcf_lines(spark, data_dir), ["allele"]).drop("kind")


def vcf_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines and the extracted genes, variants and alleles per VCF file."""
    return signals.count_signals(_read_vcf_lines(spark, data_dir))


def vcf_gene_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each VCF file's genes, inferring them from known variants and alleles if it has no gene annotations."""
    inputs = Inputs(spark, data_dir)
    catalogue = findings.TokenCatalogue.of(prepared.evidence(inputs))
    return catalogue.genome_genes(
        catalogue.signals(signals.extract_line_tokens(inputs.read("vcf_lines")))
    )


def vcf_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each uploaded genome against the stored scores, then filter the findings by variant and summarise them."""
    return analysis.analyse_genomes(*create_run(spark, data_dir))


def sample_carrier_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings that match each VCF sample's genotype, with the number of allele copies."""
    return analysis.analyse_carriers(*create_run(spark, data_dir))


def vcf_reanalysis_changes(
    spark: SparkSession, data_dir: str, since: date = RESCORING_DAY
) -> DataFrame:
    """Return the findings added, removed or reclassified by predictions scored on or after ``since``."""
    inputs, out = create_run(spark, data_dir)
    previous_predictions = prepared.load_predictions(inputs).filter(
        col("scored_at") < utc_midnight(since)
    )
    return analysis.reanalyse_genomes(
        build_core_payload(previous_predictions, prepared.evidence(inputs)), inputs, out
    )


def vcf_evidence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each genome's variants and alleles against all curated evidence, not just each pair's first row."""
    inputs = Inputs(spark, data_dir)
    return cohort.count_evidence_matches(
        inputs.read("vcf_lines"), prepared.evidence(inputs)
    )


def cohort_variant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the VCF files that contain each curated variant and star allele."""
    inputs = Inputs(spark, data_dir)
    return cohort.compute_variant_frequency(
        inputs.read("vcf_lines"), prepared.evidence(inputs)
    )


def approx_distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct variants in the cohort, per chromosome and overall."""
    return cohort.estimate_distinct_variants(_read_vcf_lines(spark, data_dir))


def approx_frequent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rsIDs present in at least 1% of VCF files, without counting the long tail."""
    return cohort.find_frequent_variants(_read_vcf_lines(spark, data_dir))


def uncovered_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genes in VCF files that have no prediction, to guide curation and alias fixes."""
    inputs = Inputs(spark, data_dir)
    return cohort.find_uncovered_genes(
        inputs.read("vcf_lines"),
        prepared.best_predictions(inputs),
        inputs.read("evidence"),
    )


def upload_drug_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each genome's findings to one row per drug, ranked by descending risk."""
    return cohort.drug_risk_per_genome(
        analysis.build_genome_findings(Inputs(spark, data_dir))
    )


def cohort_drug_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per drug, the fraction of analysed genomes with a toxic finding and the top contributing gene."""
    return cohort.drug_risk_in_cohort(
        analysis.build_genome_findings(Inputs(spark, data_dir))
    )
