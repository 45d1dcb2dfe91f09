"""Data quality reports for curators: column profiles, conflicting evidence, id conflicts and gene aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    bool_or,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    expr,
    lit,
    min_by,
    struct,
    upper,
)

from helixrisk.functions.expressions import literal, sql_literal_list, quoted
from helixrisk.functions.identifiers import strict_ids
from helixrisk.functions.text import (
    as_read,
    clean,
    clean_or_null,
    name_key,
    number,
    token_key,
)
from helixrisk.operators.components import connected_components
from helixrisk.operators.evidence import (
    GENE_COLUMNS,
    evidence_score,
    require_name_columns,
)
from helixrisk.operators.frames import coalesce_zero
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.literature import get_id_columns
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.staging import checkpoint_frame


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the missing, untidy, numeric and distinct values of every string column in a single scan.

    Identical values are pre-aggregated before the shuffle, so each distinct value is evaluated once.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    stack_args = ", ".join(f"{literal(name)}, {quoted(name)}" for name in string_cols)
    unpivoted = df.selectExpr(
        f"stack({len(string_cols)}, {stack_args}) AS (column_name, raw)"
    )
    # A zero-count placeholder row per column keeps the column in the report when the input is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode(array({sql_literal_list(*string_cols)}))", "NULL", "0"
    )
    conditions = {
        "n_rows": "true",
        "n_null": "raw IS NULL",
        "n_empty_as_read": f"value = '' AND {as_read.sql('raw')} = ''",
        "n_blank": "value = ''",
        "n_untidy": "value != '' AND value != raw",
        "n_number": f"{number.sql('value')} IS NOT NULL",
    }
    return (
        unpivoted.groupBy("column_name", "raw")
        .count()
        .union(placeholders)
        .withColumn("value", clean("raw"))
        .groupBy("column_name", "value")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .groupBy("column_name")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            expr("count_if(value != '') AS n_distinct"),
            expr("max(length(value)) AS max_length"),
        )
    )


def profile_pairs(evidence: DataFrame) -> DataFrame:
    """Profile resolved evidence per pair: counts, conflicting significance, and the first and strongest rows."""
    significance = col("significance")
    pair_stats = (
        evidence.withColumns(
            {"score": evidence_score(), "significance": name_key("significance")}
        )
        .groupBy("row_id")
        .agg(
            min_by("gene", "evidence_no").alias("gene"),
            min_by("drug_name", "evidence_no").alias("drug_name"),
            count("*").alias("n_rows"),
            F.min("evidence_no").alias("first_evidence_no"),
            min_by("evidence_no", struct(-col("score"), "evidence_no")).alias(
                "best_evidence_no"
            ),
            F.max("score").alias("best_score"),
            (bool_or(significance == "yes") & bool_or(significance == "no")).alias(
                "conflicting"
            ),
        )
    )
    variants = array(upper(clean_or_null("variant_haplotypes")))
    pmids = concat(*map(strict_ids, get_id_columns(evidence)))
    distinct_counts = (
        evidence.select(
            "row_id", explode(create_map(lit(True), variants, lit(False), pmids))
        )
        .select(
            "row_id", col("key").alias("is_variant"), explode("value").alias("value")
        )
        .dropna()
        .distinct()
        .groupBy("row_id")
        .agg(
            count_if("is_variant").alias("n_variants"),
            count_if(~col("is_variant")).alias("n_pmids"),
        )
    )
    return pair_stats.join(distinct_counts, "row_id", "left").select(
        *pair_stats.columns[:-1],
        coalesce_zero("n_variants"),
        coalesce_zero("n_pmids"),
        "conflicting",
    )


def find_id_conflicts(predictions: DataFrame, evidence: DataFrame) -> DataFrame:
    """Find ids shared by multiple pairs and pairs with multiple ids. Both cause the payload to lose evidence."""
    combined = evidence.select(*PAIR_KEY, lit(True).alias("curated")).unionByName(
        predictions.select(*PAIR_KEY, lit(False).alias("curated"))
    )
    key_counts = checkpoint_frame(
        combined.groupBy(*PAIR_KEY).agg(
            count_if("curated").alias("n_evidence"),
            count_if(~col("curated")).alias("n_predictions"),
        )
    )
    keys_by_count_col = {
        "n_pairs_of_id": ["row_id"],
        "n_ids_of_pair": ["gene", "drug_name"],
    }
    joined = key_counts
    for name, keys in keys_by_count_col.items():
        duplicates = (
            key_counts.groupBy(keys).agg(count("*").alias(name)).filter(f"{name} > 1")
        )
        joined = skew_safe_join(joined, duplicates, keys, "left")
    conflicts = joined.dropna(how="all", subset=list(keys_by_count_col)).fillna(
        1, subset=list(keys_by_count_col)
    )
    return conflicts.select(
        *PAIR_KEY, *keys_by_count_col, "n_evidence", "n_predictions"
    )


def extract_gene_aliases(evidence: DataFrame) -> DataFrame:
    """Return each raw evidence row's distinct upper-cased symbols, aliases and registry ids as the array ``names``."""
    names = array(
        *(token_key(name) for name in require_name_columns(evidence, GENE_COLUMNS))
    )
    return evidence.select(array_except(names, lit([""])).alias("names"))


def group_gene_aliases(evidence: DataFrame) -> DataFrame:
    """Group gene names into connected components, linking names that appear in the same raw evidence row."""
    edges = extract_gene_aliases(evidence).select(
        array_min("names").alias("anchor"), explode_outer("names").alias("name")
    )
    members = checkpoint_frame(
        connected_components(edges.dropna(subset=["name"])).toDF("name", "group_name")
    )
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    return skew_safe_join(members, group_sizes, ["group_name"]).select(
        "name", "group_name", "group_size"
    )
