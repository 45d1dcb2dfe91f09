"""Build on-demand exports of a gene's toxic interactions or the full details of one gene-drug pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    translate,
    when,
)

from helixrisk.functions.text import name_key
from helixrisk.operators.ensemble import (
    PROBABILITIES,
    THRESHOLD,
    VOTES,
    prediction_rank_order,
)
from helixrisk.operators.frames import first_that_holds, coalesce_zero
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.literature import LITERATURE_COLUMNS
from helixrisk.operators.payload import EVIDENCE_DETAILS, PAIR_KEY
from helixrisk.operators.ranking import with_row_number
from helixrisk.staging import staged

EXPORT_KEY = ["gene_key", "drug_key"]
_IS_TOXIC = f"weighted_pred >= {THRESHOLD}D"
_SCORES = ("weighted_prob", *PROBABILITIES, *VOTES)
TOXIC_COLUMNS = (*PAIR_KEY, *_SCORES, "summary", "evidence_support")
DETAIL_COLUMNS = (
    *PAIR_KEY,
    "summary",
    *EVIDENCE_DETAILS,
    *LITERATURE_COLUMNS,
    *_SCORES,
    "evidence_support",
)


def _with_export_key(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"gene_key": name_key("gene"), "drug_key": name_key("drug_name")}
    )


def _existing_columns(release: DataFrame, names: Sequence[str]) -> list[str]:
    columns = set(release.columns)
    return [name for name in names if name in columns]


def toxic_exports(requests: DataFrame, release: DataFrame) -> DataFrame:
    """Return the toxic rows for each gene requested without a drug, ranked by descending probability."""
    gene_requests = _with_export_key(requests).filter(
        (col("gene_key") != "") & (col("drug_key") == "")
    )
    columns = _existing_columns(release, TOXIC_COLUMNS)
    toxic_rows = skew_safe_join(
        _with_export_key(release).filter(_IS_TOXIC),
        gene_requests.select("gene_key").distinct(),
        ["gene_key"],
        "left_semi",
    )
    ranked = with_row_number(
        toxic_rows.select("gene_key", "prediction_no", *columns),
        ["gene_key"],
        prediction_rank_order(),
        "position",
    )
    return ranked.select("gene_key", col("position").cast("int"), *columns)


def detail_exports(requests: DataFrame, release: DataFrame) -> DataFrame:
    """Return the rows for each requested gene-drug pair, with every detail column present in the release."""
    requested_pairs = (
        _with_export_key(requests)
        .filter((col("gene_key") != "") & (col("drug_key") != ""))
        .select(EXPORT_KEY)
        .distinct()
    )
    return (
        _with_export_key(release)
        .join(requested_pairs, EXPORT_KEY, "left_semi")
        .select(*EXPORT_KEY, *_existing_columns(release, DETAIL_COLUMNS))
    )


def build_request_status(requests: DataFrame, release: DataFrame) -> DataFrame:
    """Return each request's mode, status, row count and export file name."""
    is_gene_level = col("drug_key") == ""
    # Count each release row once for its pair and, if toxic, once for its gene (under a blank drug key).
    row_counts = staged(
        _with_export_key(release)
        .withColumn("drug_key", explode(array_distinct(array("drug_key", lit("")))))
        .groupBy(EXPORT_KEY)
        .agg(count_if(~is_gene_level | expr(_IS_TOXIC)).alias("n_rows"))
        .filter(col("gene_key") != "")
    )
    known_genes = row_counts.filter(is_gene_level).select(
        "gene_key", lit(True).alias("gene_known")
    )
    status_conditions = {
        "invalid": "gene_key = ''",
        "gene_not_found": "gene_known IS NULL",
        "pair_not_found": "n_rows IS NULL",
        "empty": "n_rows = 0",
    }
    file_stem = concat_ws(
        "_",
        lit("export"),
        "gene_key",
        when(is_gene_level, "toxic").otherwise(col("drug_key")),
    )
    with_gene_flag = skew_safe_join(
        _with_export_key(requests), known_genes, ["gene_key"], "left"
    )
    return skew_safe_join(with_gene_flag, row_counts, EXPORT_KEY, "left").select(
        "request_id",
        when(is_gene_level, "toxic").otherwise("detail").alias("mode"),
        first_that_holds(status_conditions, "ok").alias("status"),
        coalesce_zero("n_rows"),
        when(
            isnotnull("n_rows"), concat(translate(file_stem, " ", "_"), lit(".csv"))
        ).alias("file_name"),
    )
