"""Determine which findings each sample in a genome file carries, based on its genotype.

A sample's *calls* are the text before the first colon, split on ``/`` and ``|``. A call that indexes one of the
record's ALT alleles carries the record's IDs and coordinates plus that allele's tokens. A star allele call carries only
that star allele. Any other call, such as ``0`` for the reference allele, carries nothing.

Cohort files have thousands of samples per line, and few lines are relevant. Record tokens are therefore prefiltered
with :class:`TokenSieve`, and only potentially curated tokens are exploded across samples, before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, size, split, trim

from helixrisk.functions.text import or_empty
from helixrisk.functions.vcf import (
    allele_tokens,
    base_change_tokens,
    star_alleles,
    variant_tokens,
)
from helixrisk.operators.findings import TOKEN_KEY, TokenSieve, explode_curated_tokens
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.operators.signals import ALT, ID, INFO, SAMPLES, parse_normalised_records

SAMPLE_KEY = ("upload_id", "sample_no")

_EMPTY_STRING_SQL = "''"
_ANY_ALLELE = 0


def _extract_record_tokens(lines: DataFrame) -> DataFrame:
    """Extract the tokens of every record that has samples.

    ``allele_no`` is the index of the token's ALT allele, ``_ANY_ALLELE`` for site-level tokens, or null for a called
    star allele.
    """
    is_site_level = f"allele_no = {_ANY_ALLELE}"
    site_variants = variant_tokens.sql("chrom", "pos", ID, INFO, _EMPTY_STRING_SQL)
    variants = f"if({is_site_level}, {site_variants}, {base_change_tokens.sql('chrom', 'pos', 'ref', 'alt')})"
    alleles = f"if({is_site_level}, {allele_tokens.sql(ID, _EMPTY_STRING_SQL, INFO, _EMPTY_STRING_SQL)}, {star_alleles.sql('alt', ',')})"
    called_alleles = f"""if({is_site_level}, array_distinct({star_alleles.sql("array_join(samples, ':')", "/|:")}), array())"""
    record_cols = ("upload_id", "line_no", "samples", "n_alleles")
    stack_args = "'variant', allele_no, variants, 'allele', allele_no, alleles, 'allele', NULL, called"
    return (
        parse_normalised_records(lines)
        .withColumns({"samples": expr(SAMPLES), "alts": split(expr(ALT), ",")})
        .withColumn("n_alleles", size("alts"))
        .selectExpr(
            "*",
            "posexplode(if(size(samples) > 0, array_prepend(alts, ''), NULL)) AS (allele_no, alt)",
        )
        .selectExpr(
            *record_cols,
            "allele_no",
            f"{variants} AS variants",
            f"{alleles} AS alleles",
            f"{called_alleles} AS called",
        )
        .selectExpr(*record_cols, f"stack(3, {stack_args}) AS (kind, owner, tokens)")
        .selectExpr(
            *record_cols,
            "kind",
            "owner AS allele_no",
            "explode(array_distinct(tokens)) AS token",
        )
    )


def extract_carried_tokens(lines: DataFrame, token_filter: TokenSieve) -> DataFrame:
    """Return each ``kind`` and ``token`` that passes ``token_filter``, once per call (``call_no``) that carries it."""
    allele_index = r"if(call RLIKE r'\A[0-9]+\z', try_cast(call AS int), NULL)"
    carries_token = f"""
        CASE WHEN allele_no IS NULL THEN call = token
             WHEN allele_no = {_ANY_ALLELE} THEN {allele_index} BETWEEN 1 AND n_alleles
             ELSE {allele_index} = allele_no END"""
    return (
        token_filter.narrow(_extract_record_tokens(lines))
        .selectExpr("*", "posexplode(samples) AS (earlier_samples, sample)")
        .selectExpr(
            "*",
            "posexplode(split(substring_index(sample, ':', 1), '[/|]')) AS (call_no, padded)",
        )
        .withColumn("call", trim("padded"))
        .filter(carries_token)
        .selectExpr(
            "upload_id",
            "earlier_samples + 1 AS sample_no",
            "line_no",
            "call_no",
            *TOKEN_KEY,
        )
    )


def build_carrier_findings(lines: DataFrame, payload: DataFrame) -> DataFrame:
    """Match each sample to the stored ``payload`` rows whose variant or allele it carries.

    ``copies`` is the maximum number of the sample's calls that match the row within a single record. Genes are not used
    for matching, and duplicate lines do not affect the result. The first shuffle key includes ``line_no`` so that a
    whole genome is distributed evenly across partitions.
    """
    curated_tokens = explode_curated_tokens(payload, or_empty).select(
        *TOKEN_KEY, "row_id"
    )
    copy_counts = (
        skew_safe_join(
            extract_carried_tokens(lines, TokenSieve.of(curated_tokens)),
            curated_tokens,
            TOKEN_KEY,
        )
        .groupBy(*SAMPLE_KEY, "row_id", "line_no")
        .agg(size(collect_set("call_no")).alias("copies"))
        .groupBy(*SAMPLE_KEY, "row_id")
        .agg(F.max("copies").alias("copies"))
    )
    findings = skew_safe_join(copy_counts, payload, ["row_id"])
    return findings.select(
        *SAMPLE_KEY, *PAIR_KEY, "weighted_prob", "weighted_pred", "copies"
    )
