"""Parse genome file lines into VCF records and extract their gene, variant and allele tokens (*signals*)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    split,
    xxhash64,
    zeroifnull,
)

from helixrisk.functions.text import clean, token_key, trimmed
from helixrisk.functions.vcf import (
    allele_tokens,
    base_change_tokens,
    gene_tokens,
    short_chromosome,
    variant_tokens,
    whole_field,
)
from helixrisk.operators.frames import filter_without_pushdown, coalesce_zero
from helixrisk.staging import staged

KINDS = ("gene", "variant", "allele")
SIGNAL_COLUMNS = ("upload_id", "kind", "token")

# Field positions in a VCF record. A valid record has at least the eight fields up to and including INFO.
CHROM, POS, ID, REF, ALT, INFO = (f"fields[{i}]" for i in (0, 1, 2, 3, 4, 7))
SAMPLES = "slice(fields, 10, size(fields))"
MIN_FIELDS = 8
# Target number of input lines per task when deduplicating lines or their tokens.
LINES_PER_TASK = 100_000

_IS_HEADER = "startswith(line, '#')"
_IS_RECORD = f"size(fields) >= {MIN_FIELDS}"
# Fast path for nearly all lines: printable ASCII with no whitespace other than interior tabs.
_IS_TIDY = r"line RLIKE r'\A[!-~][\t!-~]*+(?<!\t)\z'"


def _with_fields(lines: DataFrame, text: str) -> DataFrame:
    """Add ``fields`` by splitting the trimmed ``text`` on tabs, or on any whitespace if that yields too few fields."""
    fields_expr = rf"if(size(tabbed) >= {MIN_FIELDS}, tabbed, regexp_extract_all(text, r'(?U)\S+', 0))"
    return (
        lines.withColumn("text", expr(text))
        .withColumn("tabbed", split("text", "\t"))
        .selectExpr(*lines.columns, f"{fields_expr} AS fields")
    )


def _records(lines: DataFrame, text: str) -> DataFrame:
    return filter_without_pushdown(
        _with_fields(lines.filter(f"NOT {_IS_HEADER}"), text), _IS_RECORD
    )


def parse_distinct_records(lines: DataFrame) -> DataFrame:
    """Deduplicate redelivered lines and parse the variant records."""
    return parse_records(lines.select("upload_id", "line_no", "line").distinct())


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each variant record into columns, keeping duplicates."""
    return (
        _records(lines, trimmed.sql("line"))
        .withColumn("chrom", token_key(CHROM))
        .select(
            "upload_id",
            "line_no",
            "chrom",
            short_chromosome("chrom").alias("chrom_short"),
            clean(POS).alias("pos"),
            clean(ID).alias("id"),
            token_key(REF).alias("ref"),
            clean(ALT).alias("alt"),
            clean(INFO).alias("info"),
            expr(SAMPLES).alias("samples"),
        )
    )


def parse_normalised_records(lines: DataFrame) -> DataFrame:
    """Parse variant records with ``fields``, ``chrom``, ``pos`` and ``ref`` normalised for the token functions."""
    # Normalise case and interior whitespace once per line rather than once per field and subfield.
    normalised_line = trimmed.sql(r"regexp_replace(line, r'(?U)[\s&&[^\t]]+', ' ')")
    records = _records(lines, f"upper(if({_IS_TIDY}, line, {normalised_line}))")
    return records.withColumns(
        {"chrom": whole_field(CHROM), "pos": whole_field(POS), "ref": whole_field(REF)}
    )


def extract_line_tokens(
    lines: DataFrame, kinds: Sequence[str] = KINDS, base_changes: bool = True
) -> DataFrame:
    """Return ``upload_id``, ``line_no``, ``kind`` and the upper-cased ``token`` for every token occurrence.

    Requires no shuffle and supports streaming. Base changes make up half of all tokens, so callers that cannot match
    them can pass ``base_changes=False``.
    """
    if tuple(kinds) == ("allele",):
        lines = lines.filter("contains(line, '*')")
    variants_expr = variant_tokens.sql("chrom", "pos", ID, INFO, "calls")
    base_changes_expr = base_change_tokens.sql("chrom", "pos", "ref", ALT)
    token_exprs = {
        "gene": gene_tokens.sql(INFO),
        "variant": (
            f"concat({variants_expr}, {base_changes_expr})"
            if base_changes
            else variants_expr
        ),
        "allele": allele_tokens.sql(ID, ALT, INFO, "calls"),
    }
    stack_args = ", ".join(f"'{kind}', {kind}_tokens" for kind in kinds)
    line_key = ("upload_id", "line_no")
    return (
        parse_normalised_records(lines)
        .withColumn("calls", expr(f"array_join({SAMPLES}, ':')"))
        .selectExpr(
            *line_key, *(f"{token_exprs[kind]} AS {kind}_tokens" for kind in kinds)
        )
        .selectExpr(*line_key, f"stack({len(kinds)}, {stack_args}) AS (kind, tokens)")
        .selectExpr(*line_key, "kind", "explode(tokens) AS token")
    )


@dataclass(frozen=True)
class _Spread:
    """Salted partitioning that scales with line count. Small genomes stay in one partition; ``large`` ones are split."""

    tasks: int
    large: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "_Spread":
        line_counts = staged(lines.groupBy("upload_id").count())
        (n_lines,) = line_counts.agg(zeroifnull(F.sum("count"))).first()
        salt_counts = line_counts.select(
            "upload_id", ceil(col("count") * 8 / LINES_PER_TASK).alias("pieces")
        )
        parallelism = lines.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(parallelism, n_lines // LINES_PER_TASK),
            salt_counts.filter("pieces > 1"),
        )

    def by(self, rows: DataFrame, column: str) -> DataFrame:
        """Add a ``piece`` salt and repartition, co-locating a genome's rows that have the same value in ``column``."""
        salt = pmod(xxhash64(column), coalesce("pieces", lit(1)))
        salted = rows.join(broadcast(self.large), "upload_id", "left").select(
            *rows.columns, salt.alias("piece")
        )
        return salted.repartition(self.tasks, "upload_id", "piece")

    def signals(self, lines: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
        return (
            self.by(extract_line_tokens(lines, kinds).select(*SIGNAL_COLUMNS), "token")
            .distinct()
            .drop("piece")
        )


def signals(lines: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return each genome's distinct tokens. Partition size stays bounded regardless of genome or cohort size."""
    return _Spread.of(lines).signals(lines, kinds)


def count_signals(lines: DataFrame) -> DataFrame:
    """Count each genome's lines by parse outcome and its distinct tokens by kind."""
    partitioner = _Spread.of(lines)
    is_header = expr(f"{_IS_HEADER} IS TRUE")
    is_record = expr(f"(NOT {_IS_HEADER} AND {_IS_RECORD}) IS TRUE")
    classified = _with_fields(lines, trimmed.sql("line")).withColumns(
        {"header": is_header, "record": is_record}
    )
    line_counts = (
        partitioner.by(
            classified.select("upload_id", "line_no", "header", "record"), "line_no"
        )
        .groupBy("upload_id", "piece", "line_no")
        .agg(
            count("*").alias("copies"),
            F.max("header").alias("header"),
            F.max("record").alias("record"),
        )
        .groupBy("upload_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum(col("copies") - 1).alias("n_redelivered"),
            count_if("header").alias("n_header"),
            count_if("record").alias("n_records"),
            count_if(~col("header") & ~col("record")).alias("n_dropped"),
        )
    )
    count_exprs = [count_if(col("kind") == kind).alias(f"n_{kind}s") for kind in KINDS]
    token_counts = partitioner.signals(lines).groupBy("upload_id").agg(*count_exprs)
    return line_counts.join(token_counts, "upload_id", "left").select(
        *line_counts.columns, *(coalesce_zero(f"n_{kind}s") for kind in KINDS)
    )
