"""Cohort-level aggregations of variants, genes and drug risks across all genome files."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    lower,
    min_by,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sqrt,
    struct,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from helixrisk.functions.text import or_empty, token_key
from helixrisk.functions.vcf import MISSING_VALUE_TOKENS, all_pieces
from helixrisk.operators.evidence import evidence_score
from helixrisk.operators.findings import TOKEN_KEY, TokenSieve, explode_curated_tokens
from helixrisk.operators.frames import coalesce_zero
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.profiling import extract_gene_aliases
from helixrisk.operators.ranking import first_per_key, with_row_number
from helixrisk.operators.signals import extract_line_tokens, parse_records, signals
from helixrisk.staging import checkpoint_frame, staged

# An HLL sketch with 2**14 registers has a standard error of 0.8% and is nearly exact at low cardinalities.
SKETCH_BITS = 14
# The frequent rsID search uses enough hash buckets that the average bucket count is this fraction of the threshold.
COUNTER_LOAD_FACTOR = 1 / 64
# Target number of (genome, evidence row) matches per task.
MATCHES_PER_TASK = 500_000

_CURATED_KINDS = ("variant", "allele")


def _group_evidence(evidence: DataFrame) -> DataFrame:
    """Collapse each gene-drug pair's evidence rows with the same match keys into one ``entry``.

    Each entry has its rank within the pair (``place``) and is returned with a hash of the pair's gene.
    """
    # Plain genotypes never match a star allele, so they can be grouped together.
    star_allele = when(col("alleles").contains("*"), token_key("alleles")).otherwise("")
    pair_window = Window.partitionBy("row_id").orderBy("best")
    return (
        evidence.withColumns(
            {
                "variant_haplotypes": token_key("variant_haplotypes"),
                "alleles": star_allele,
            }
        )
        .groupBy("row_id", "variant_haplotypes", "alleles")
        .agg(
            count("*").alias("n"),
            F.min(
                struct((0 - evidence_score()).alias("weakness"), "evidence_no")
            ).alias("best"),
            F.min(F.hash(upper("gene"))).alias("gene"),
        )
        .select(
            "variant_haplotypes",
            "alleles",
            first("gene").over(pair_window).alias("gene"),
            struct(
                "row_id",
                row_number().over(pair_window).alias("place"),
                "n",
                "best.evidence_no",
            ).alias("entry"),
        )
    )


def _plan_tile_grids(
    genome_tokens: DataFrame, curated_tokens: DataFrame, tile_size: float
) -> DataFrame:
    """Count each gene's ``matches`` and choose the cheapest grid of pair ``parts`` by genome ``slices``."""
    genome_counts = genome_tokens.groupBy(TOKEN_KEY).agg(count("*").alias("holders"))
    gene_sizes = (
        skew_safe_join(
            curated_tokens.groupBy("gene", *TOKEN_KEY).agg(count("*").alias("entries")),
            genome_counts,
            TOKEN_KEY,
        )
        .groupBy("gene")
        .agg(
            expr("sum(entries * holders) AS matches"),
            expr("sum(entries) / sum(holders) AS shape"),
        )
    )
    n_tiles = F.ceil(col("matches") / tile_size)
    n_parts = least(F.ceil(sqrt(n_tiles * col("shape"))), n_tiles)
    return gene_sizes.select(
        "gene",
        "matches",
        n_parts.alias("parts"),
        F.ceil(n_tiles / n_parts).alias("slices"),
    )


def count_evidence_matches(
    lines: DataFrame, evidence: DataFrame, per_task: int = MATCHES_PER_TASK
) -> DataFrame:
    """Count the evidence rows matching by variant, allele or either, and pick the strongest, per genome and pair.

    A token's matches are the cross product of its genomes and evidence rows, so they are never shuffled. Instead, each
    gene's pairs and genomes are partitioned into tiles. A tile receives both lists for each of its tokens, then expands
    and aggregates the cross product locally.
    """
    curated_tokens = explode_curated_tokens(staged(_group_evidence(evidence)), or_empty)
    genome_tokens = staged(
        TokenSieve.of(curated_tokens).sift(extract_line_tokens(lines, _CURATED_KINDS))
    )
    grids = staged(_plan_tile_grids(genome_tokens, curated_tokens, per_task / 2))
    (n_matches,) = grids.agg(zeroifnull(F.sum("matches"))).first()
    n_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism, n_matches // per_task
    )
    # There are at most a few multi-tile genes per task, so their grids are small enough to broadcast.
    evidence_lists = staged(
        curated_tokens.join(
            broadcast(grids.filter("parts * slices > 1")), "gene", "left"
        )
        .fillna(1, ["parts", "slices"])
        .groupBy(
            "gene",
            pmod(xxhash64("entry.row_id"), "parts").alias("part"),
            "slices",
            *TOKEN_KEY,
        )
        .agg(collect_list("entry").alias("entries"))
    )
    genome_lists = (
        skew_safe_join(genome_tokens, evidence_lists.drop("entries"), TOKEN_KEY)
        .groupBy(
            "gene",
            "part",
            pmod(xxhash64("upload_id"), "slices").alias("slice"),
            *TOKEN_KEY,
        )
        .agg(collect_list(struct("upload_id")).alias("holders"))
    )
    kind = col("kind")
    return (
        skew_safe_join(genome_lists, evidence_lists, ["gene", "part", *TOKEN_KEY])
        .select(
            F.hash("gene", "part", "slice").alias("tile"), "kind", "holders", "entries"
        )
        .repartition(n_partitions, "tile")
        .select("tile", "kind", "entries", inline("holders"))
        .select("tile", "kind", "upload_id", inline("entries"))
        .groupBy("tile", "upload_id", "row_id", "place", "n", "evidence_no")
        .agg(
            bool_or(kind == "variant").alias("by_variant"),
            bool_or(kind == "allele").alias("by_allele"),
        )
        .groupBy("tile", "upload_id", "row_id")
        .agg(
            F.sum(col("n") * col("by_variant").cast("int")).alias("n_by_variant"),
            F.sum(col("n") * col("by_allele").cast("int")).alias("n_by_allele"),
            F.sum("n").alias("n_evidence"),
            min_by("evidence_no", "place").alias("best_evidence_no"),
        )
        .drop("tile")
    )


def compute_variant_frequency(lines: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return evidence and pair counts per curated variant or allele, plus the number and share of genomes with it."""
    evidence_counts = staged(
        explode_curated_tokens(evidence)
        .groupBy(TOKEN_KEY)
        .agg(count("*").alias("n_evidence"), count_distinct("row_id").alias("n_pairs"))
    )
    genome_tokens = TokenSieve.of(evidence_counts).sift(
        extract_line_tokens(lines, _CURATED_KINDS)
    )
    upload_counts = genome_tokens.groupBy(TOKEN_KEY).agg(count("*").alias("n_uploads"))
    n_files = lines.agg(count_distinct("upload_id")).scalar()
    token_counts = evidence_counts.join(upload_counts, TOKEN_KEY, "left").select(
        *evidence_counts.columns, coalesce_zero("n_uploads")
    )
    return token_counts.withColumn("share", try_divide("n_uploads", n_files))


def estimate_distinct_variants(lines: DataFrame) -> DataFrame:
    """Count calls and estimate distinct variants and genomes with HyperLogLog, per chromosome and overall.

    Duplicate lines are removed after parsing, once each call has been reduced to a few narrow columns.
    """
    alleles = f"if(chrom_short != '' AND pos != '', {all_pieces.sql('upper(alt)', ',')}, NULL)"
    calls = (
        parse_records(lines)
        .selectExpr("*", f"posexplode({alleles}) AS (place, allele)")
        .filter(~col("allele").isin(*MISSING_VALUE_TOKENS))
        .selectExpr(
            "upload_id",
            "line_no",
            "place",
            "chrom_short",
            "xxhash64(chrom_short, pos, ref, allele) AS variant",
        )
        .distinct()
    )
    sketches = checkpoint_frame(
        calls.groupBy("chrom_short").agg(
            count("*").alias("n_calls"),
            hll_sketch_agg("variant", SKETCH_BITS).alias("variants"),
            hll_sketch_agg("upload_id", SKETCH_BITS).alias("uploads"),
        )
    )
    overall = sketches.agg(
        lit("all").alias("level"),
        lit("").alias("chrom_short"),
        coalesce(F.sum("n_calls"), lit(0)).alias("n_calls"),
        hll_union_agg("variants", True).alias("variants"),
        hll_union_agg("uploads", True).alias("uploads"),
    )
    return overall.unionByName(sketches.withColumn("level", lit("chromosome"))).select(
        "level",
        "chrom_short",
        "n_calls",
        hll_sketch_estimate("variants").alias("n_variants"),
        hll_sketch_estimate("uploads").alias("n_uploads"),
    )


def find_frequent_variant_candidates(
    lines: DataFrame, min_files: float, mentions: int
) -> DataFrame:
    """Return ``token`` and ``upload_id`` for rsIDs that may occur in at least ``min_files`` genomes.

    A cheap first pass counts rsID-like strings in hash buckets, so the IDs themselves are never shuffled. The number of
    buckets scales with ``mentions``, which keeps pruning as effective for whole genomes as for small panels. A bucket
    can only overestimate an ID's count, so dropping low-count buckets prunes the long tail with no false negatives.
    """
    n_buckets = max(1, ceil(mentions / COUNTER_LOAD_FACTOR / max(min_files, 1)))
    bucket = pmod(xxhash64("rs_id"), lit(n_buckets)).alias("token")
    raw_rs_ids = lines.select(
        explode(regexp_extract_all(upper("line"), lit("RS[0-9]+"), 0)).alias("rs_id")
    )
    frequent_buckets = (
        raw_rs_ids.groupBy(bucket).count().filter(col("count") >= min_files)
    )
    rs_ids = extract_line_tokens(lines, ["variant"], base_changes=False).filter(
        col("token").rlike(r"\ARS[0-9]+\z")
    )
    bucketed_rs_ids = rs_ids.withColumnRenamed("token", "rs_id").select(
        "rs_id", "upload_id", bucket
    )
    return (
        TokenSieve.of(frequent_buckets)
        .narrow(bucketed_rs_ids)
        .selectExpr("rs_id AS token", "upload_id")
    )


def find_frequent_variants(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the rsIDs found in at least ``min_share`` of the genomes, computing exact counts for candidates only."""
    mentions_per_file = lines.groupBy("upload_id").agg(
        F.sum(regexp_count("line", lit("[Rr][Ss][0-9]"))).alias("mentions")
    )
    n_files, mentions = mentions_per_file.agg(
        count("*"), zeroifnull(F.sum("mentions"))
    ).first()
    min_files = min_share * n_files - 1e-9
    return (
        find_frequent_variant_candidates(lines, min_files, mentions)
        .groupBy("token")
        .agg(count_distinct("upload_id").alias("n_uploads"))
        .filter(col("n_uploads") >= min_files)
        .withColumn("n_files", lit(n_files).cast("bigint"))
    )


def find_uncovered_genes(
    lines: DataFrame, payload: DataFrame, raw_evidence: DataFrame
) -> DataFrame:
    """Return genes that appear in genome files but not in the payload, ranked by number of genomes."""
    upload_counts = (
        signals(lines, ["gene"])
        .groupBy(col("token").alias("gene"))
        .agg(count("*").alias("n_uploads"))
    )
    evidence_counts = (
        extract_gene_aliases(raw_evidence)
        .select(explode_outer("names").alias("gene"))
        .groupBy("gene")
        .agg(count("*").alias("n_evidence"))
    )
    uncovered = (
        upload_counts.join(
            payload.select(upper("gene").alias("gene")).distinct(), "gene", "left_anti"
        )
        .join(evidence_counts, "gene", "left")
        .select("gene", "n_uploads", coalesce_zero("n_evidence"))
    )
    return with_row_number(uncovered, [], [desc("n_uploads"), "gene"], "rank")


def drug_risk_per_genome(findings: DataFrame) -> DataFrame:
    """Return one row per genome and drug, ranked by descending risk.

    Findings are aggregated first, so the per-genome window only sorts the aggregated rows.
    """
    top_finding = F.min(
        struct((0 - col("weighted_prob")).alias("safety"), "row_id", "gene")
    )
    drug_risks = findings.groupBy(
        "upload_id", lower("drug_name").alias("drug_key")
    ).agg(
        count("*").alias("n_findings"),
        count_if(col("weighted_pred") == 1).alias("n_toxic"),
        F.max("weighted_prob").alias("max_prob"),
        top_finding["row_id"].alias("top_row_id"),
        top_finding["gene"].alias("top_gene"),
    )
    rank = row_number().over(
        Window.partitionBy("upload_id").orderBy(desc("max_prob"), "drug_key")
    )
    return drug_risks.select(
        "upload_id", "drug_key", rank.alias("rank"), *drug_risks.columns[2:]
    )


def drug_risk_in_cohort(findings: DataFrame) -> DataFrame:
    """Return, per drug, the share of its genomes with a toxic finding and the gene implicated in the most genomes."""
    gene_flags = checkpoint_frame(
        findings.groupBy(
            lower("drug_name").alias("drug_key"),
            "upload_id",
            upper("gene").alias("top_gene"),
        ).agg(
            bool_or(col("weighted_pred") == 1).alias("toxic"),
            bool_or((col("weighted_pred") == 1) & col("variant_hit")).alias("backed"),
        )
    )
    toxic_shares = (
        gene_flags.groupBy("drug_key", "upload_id")
        .agg(bool_or("toxic").alias("toxic"), bool_or("backed").alias("backed"))
        .groupBy("drug_key")
        .agg(
            count("*").alias("n_uploads"),
            count_if("toxic").alias("n_toxic_uploads"),
            count_if("backed").alias("n_variant_backed"),
            (count_if("toxic") / count("*")).alias("toxic_share"),
        )
    )
    gene_counts = gene_flags.filter("toxic").groupBy("drug_key", "top_gene").count()
    top_genes = first_per_key(gene_counts, ["drug_key"], [desc("count"), "top_gene"])
    return toxic_shares.join(top_genes.drop("count"), "drug_key", "left")
