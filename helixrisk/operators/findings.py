"""Match each genome's signals to the relevant gene-drug pairs (its findings).

All genomes are processed together, so conditions such as "the file lists no gene" and "any variant matches" are
per-upload anti joins rather than branches. These joins carry only keys; text columns are joined back at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    sort_array,
    xxhash64,
)

from helixrisk.functions.expressions import ColumnFunction
from helixrisk.functions.text import clean, is_blank, or_empty, squeezed, trimmed
from helixrisk.operators.ensemble import DECISION_COLUMNS
from helixrisk.operators.frames import first_that_holds, coalesce_zero
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.operators.signals import SIGNAL_COLUMNS
from helixrisk.staging import staged

GENOME_FILE_PATTERN = r"(?i)\.vcf(\.gz)?\z"
# Sized for about 40 million curated tokens. Beyond that the false positive rate rises, but results stay correct.
BLOOM_FILTER_WORDS = 1 << 22
TOKEN_KEY = ["kind", "token"]
# The only payload columns that need to be materialised when findings are just counted or compared.
MATCHED_COLUMNS = (
    *PAIR_KEY,
    "prediction_no",
    "variant_haplotypes",
    "alleles",
    "weighted_prob",
    "weighted_pred",
)
FINDING_COLUMNS = (
    "upload_id",
    *PAIR_KEY,
    *DECISION_COLUMNS,
    "variant_hit",
    "evidence_support",
    "summary",
)


def is_genome_file() -> Column:
    """Return whether ``file_name`` has a VCF extension, plain or gzipped."""
    return col("file_name").rlike(GENOME_FILE_PATTERN)


def get_genome_requests(uploads: DataFrame) -> DataFrame:
    """Return the genome file uploads with their trimmed ``drug_query``; an empty query means all drugs."""
    return uploads.filter(is_genome_file()).select(
        "upload_id", trimmed("drug_query").alias("drug_query")
    )


def explode_curated_tokens(
    rows: DataFrame, normalise: ColumnFunction = clean
) -> DataFrame:
    """Unpivot each row's variant and allele into ``kind`` and ``token``, dropping empty tokens."""
    variant = normalise.sql("variant_haplotypes")
    allele = normalise.sql("alleles")
    stack_expr = f"stack(2, 'variant', upper({variant}), 'allele', upper({allele})) AS (kind, token)"
    return rows.selectExpr("*", stack_expr).filter("token != ''")


@dataclass(frozen=True)
class TokenSieve:
    """A Bloom filter over the curated variants and alleles, which are a tiny fraction of those in a genome.

    It drops the other tokens before any shuffle. The filter is a table of at most ``size`` 64-bit words, so it can be
    broadcast regardless of the evidence size. The few false positives are removed by the exact joins downstream.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, curated_tokens: DataFrame, size: int = BLOOM_FILTER_WORDS
    ) -> "TokenSieve":
        """Build the filter from the ``token`` column of a materialised table."""
        return cls(
            _with_bloom_bits(curated_tokens, size)
            .groupBy("word")
            .agg(bit_or("bits").alias("known")),
            size,
        )

    def stored(self) -> "TokenSieve":
        """Return a materialised copy of the filter, for reuse across the micro-batches of a stream."""
        return TokenSieve(staged(self.words), self.size)

    def narrow(self, rows: DataFrame, bypass_condition: str = "false") -> DataFrame:
        """Return the rows whose ``token`` may be in the filter or that satisfy ``bypass_condition``."""
        probed = _with_bloom_bits(rows, self.size).join(
            broadcast(self.words), "word", "left"
        )
        return probed.filter(f"{bypass_condition} OR known & bits = bits").select(
            rows.columns
        )

    def sift(self, tokens: DataFrame) -> DataFrame:
        """Return each genome's gene tokens and any other tokens that pass the filter, deduplicated."""
        return self.narrow(tokens.select(*SIGNAL_COLUMNS), "kind = 'gene'").distinct()


def _with_bloom_bits(rows: DataFrame, size: int) -> DataFrame:
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(digest, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    return rows.withColumn("digest", xxhash64("token")).selectExpr(
        "*", f"pmod(digest, {size}) word", f"{bitmask} bits"
    )


@dataclass(frozen=True)
class TokenCatalogue:
    """A lookup from curated tokens to genes and a Bloom filter over those tokens, built in one scan of the evidence."""

    genes: DataFrame
    sieve: TokenSieve

    @classmethod
    def of(cls, evidence: DataFrame) -> "TokenCatalogue":
        """Index resolved evidence. A payload keeps a padded ``NA`` as text, so the Bloom filter must include it too."""
        tokens = staged(
            explode_curated_tokens(evidence, squeezed)
            .selectExpr(*TOKEN_KEY, "upper(gene) AS gene")
            .distinct()
        )
        return cls(tokens.filter(~is_blank("token")), TokenSieve.of(tokens))

    def signals(self, tokens: DataFrame) -> DataFrame:
        """Apply the Bloom filter to ``tokens`` and materialise the result."""
        return staged(self.sieve.sift(tokens))

    def genome_genes(self, signals: DataFrame) -> DataFrame:
        """Return each genome's annotated genes or, if it has none, the genes inferred from its other tokens."""
        annotated_genes = signals.filter("kind = 'gene'").selectExpr(
            "upload_id", "token AS gene", "'annotation' AS source"
        )
        annotated_uploads = annotated_genes.select("upload_id").distinct()
        unannotated_signals = skew_safe_join(
            signals.filter("kind != 'gene'"),
            annotated_uploads,
            ["upload_id"],
            "left_anti",
        )
        inferred_genes = skew_safe_join(
            unannotated_signals, self.genes, TOKEN_KEY
        ).selectExpr("upload_id", "gene", "'evidence'")
        return annotated_genes.union(inferred_genes.distinct())


@dataclass(frozen=True)
class Genomes:
    """The requests, signals and genes of a set of genome files, independent of the scores they are matched against."""

    requests: DataFrame
    signals: DataFrame
    genes: DataFrame

    @classmethod
    def profile(
        cls, requests: DataFrame, tokens: DataFrame, catalogue: TokenCatalogue
    ) -> "Genomes":
        """Filter the genomes' ``tokens`` and resolve the genes of each requested genome."""
        signals = catalogue.signals(tokens)
        genes = skew_safe_join(catalogue.genome_genes(signals), requests, ["upload_id"])
        keys = genes.selectExpr(
            "upload_id", "gene AS gene_key", "upper(drug_query) AS drug_key"
        )
        return cls(requests, signals, staged(keys))

    def match(self, candidates: DataFrame) -> DataFrame:
        """Return ``upload_id``, ``row_id``, ``gene`` and ``variant_hit`` for the payload rows matching each genome.

        A genome with a variant or allele hit keeps only its hits. Its genes are therefore first joined to their
        distinct tokens and filtered to the tokens in the genome, and are expanded to all their pairs only if there are
        no hits. This avoids join fan-out into rows that would be discarded, whether from a gene with many pairs or from
        a token shared by many genes.
        """
        join_key = ["gene_key", "drug_key"]
        keyed_candidates = candidates.selectExpr(
            "row_id",
            "gene",
            "variant_haplotypes",
            "alleles",
            "upper(gene) AS gene_key",
            "explode(array(upper(drug_name), '')) AS drug_key",
        )
        candidate_tokens = explode_curated_tokens(keyed_candidates, or_empty)
        hit_key = [*join_key, *TOKEN_KEY]
        # A plain genotype can never equal a star allele.
        gene_tokens = (
            candidate_tokens.filter("kind = 'variant' OR contains(token, '*')")
            .select(hit_key)
            .distinct()
        )
        genome_tokens = self.signals.filter("kind != 'gene'")
        matched_tokens = skew_safe_join(self.genes, gene_tokens, join_key).join(
            genome_tokens, list(SIGNAL_COLUMNS), "left_semi"
        )
        output_columns = ("upload_id", "row_id", "gene")
        hits = staged(
            skew_safe_join(matched_tokens, candidate_tokens, hit_key)
            .selectExpr(*output_columns, "true AS variant_hit")
            .distinct()
        )
        without_hits = skew_safe_join(
            self.genes, hits.select("upload_id").distinct(), ["upload_id"], "left_anti"
        )
        return hits.union(
            skew_safe_join(without_hits, keyed_candidates, join_key).selectExpr(
                *output_columns, "false"
            )
        )

    def outcomes(self, matches: DataFrame) -> DataFrame:
        """Return each request's ``status`` (``ok`` or why it has no findings), ``n_records`` and ``gene_display``."""
        gene_counts = matches.groupBy("upload_id", "gene").agg(
            count("*").alias("n_records")
        )
        uploads_with_genes = self.genes.select("upload_id").distinct()
        totals = (
            gene_counts.unionByName(uploads_with_genes, allowMissingColumns=True)
            .groupBy("upload_id")
            .agg(
                F.sum("n_records").alias("n_records"),
                array_join(sort_array(collect_list("gene")), ", ").alias(
                    "gene_display"
                ),
            )
        )
        status = first_that_holds(
            {
                "no_genes": "gene_display IS NULL",
                "no_interactions": "n_records IS NULL",
            },
            "ok",
        )
        return self.requests.join(totals, "upload_id", "left").select(
            "upload_id",
            status.alias("status"),
            coalesce_zero("n_records"),
            or_empty("gene_display").alias("gene_display"),
            col("drug_query").alias("drug_used"),
        )


def enrich_findings(matches: DataFrame, rows: DataFrame) -> DataFrame:
    """Join matches to ``rows`` on ``row_id``, keeping only ``upload_id`` and ``variant_hit`` from the match."""
    return skew_safe_join(
        matches.select("upload_id", "row_id", "variant_hit"), rows, ["row_id"]
    )


def finding_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two analyses of the same genomes, returning findings that were added, removed or changed prediction."""
    join_key = ["upload_id", "row_id"]

    def select_prefixed_scores(findings: DataFrame, prefix: str) -> DataFrame:
        return findings.select(*join_key, "weighted_prob", "weighted_pred").toDF(
            *join_key, f"{prefix}_prob", f"{prefix}_pred"
        )

    change_type = first_that_holds(
        {
            "added": "old_pred IS NULL",
            "removed": "new_pred IS NULL",
            "flipped": "old_pred != new_pred",
        }
    )
    compared = (
        select_prefixed_scores(old, "old")
        .join(select_prefixed_scores(new, "new"), join_key, "full")
        .withColumn("change", change_type)
    )
    return compared.dropna(subset=["change"]).select(
        *join_key, "change", "old_prob", "new_prob", "old_pred", "new_pred"
    )
