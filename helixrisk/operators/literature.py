"""Literature operators: collect PMIDs per gene-drug pair, backfill missing ones and build fetch and search backlogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from helixrisk.functions.dates import utc_day
from helixrisk.functions.expressions import quoted
from helixrisk.functions.identifiers import (
    DEFAULT_LINK_BASE,
    NO_IDS_PLACEHOLDER,
    first_strict_id,
    lenient_id,
    lenient_ids,
    publication_link,
    strict_ids,
)
from helixrisk.functions.text import clean, first_clean
from helixrisk.functions.wording import fill_template
from helixrisk.operators.ensemble import strength
from helixrisk.operators.evidence import evidence_score, evidence_title
from helixrisk.operators.frames import (
    rename_conflicting_columns,
    coalesce_zero,
    unique_column_name,
)
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import first_per_key, with_row_number

# Query template for finding publications about a gene-drug pair.
SEARCH_TERM = "{gene} AND {drug} AND (pharmacogenomics OR pharmacogenetics)"

BEST_COLUMNS = ("best_pmid", "best_title", "best_year")
LITERATURE_COLUMNS = ("pmids", *BEST_COLUMNS)


def get_id_columns(evidence: DataFrame) -> list[str]:
    """Return the quoted names of the PMID columns. ``pmid_n`` is excluded because it is a publication count."""
    return [
        quoted(name)
        for name in evidence.columns
        if name.lower().startswith("pmid") and name.lower() != "pmid_n"
    ]


def get_year_columns(evidence: DataFrame) -> list[str]:
    """Return the quoted names of the columns whose name contains ``year``."""
    return [quoted(name) for name in evidence.columns if "year" in name.lower()]


def citations(evidence: DataFrame) -> DataFrame:
    """Return one row per PMID occurrence in resolved evidence: ``row_id``, ``pmid`` and the sort key ``seen``."""
    id_strings = array([expr(f"string({name})") for name in get_id_columns(evidence)])
    return (
        evidence.select(
            "row_id", "evidence_no", posexplode(id_strings).alias("column_no", "text")
        )
        .select(
            "row_id",
            "column_no",
            "evidence_no",
            posexplode(strict_ids("text")).alias("offset", "pmid"),
        )
        .select(
            "row_id", "pmid", struct("column_no", "evidence_no", "offset").alias("seen")
        )
    )


def build_citation_lists(citations_df: DataFrame) -> DataFrame:
    """Collect each pair's distinct PMIDs in first-seen order, as the array ``cited`` and the string ``pmids``.

    PMIDs are deduplicated before ``collect_list``, so each array has no more entries than the output string.
    """
    return (
        citations_df.groupBy("row_id", "pmid")
        .agg(F.min("seen").alias("seen"))
        .groupBy("row_id")
        .agg(sort_array(collect_list(struct("seen", "pmid"))).alias("cited"))
        .withColumn("pmids", array_join("cited.pmid", ","))
    )


def best_evidence_columns(evidence: DataFrame) -> list[Column]:
    """Return expressions for ``best_evidence_no`` and the :data:`BEST_COLUMNS` of a pair's strongest evidence row."""
    return [
        col("evidence_no").alias("best_evidence_no"),
        first_strict_id(*get_id_columns(evidence)).alias("best_pmid"),
        evidence_title().alias("best_title"),
        first_clean(*get_year_columns(evidence)).alias("best_year"),
    ]


def get_strongest_evidence(evidence: DataFrame) -> DataFrame:
    """Return the evidence number, first PMID, title and year of each pair's highest-scoring resolved evidence row.

    Ties are broken by the lowest ``evidence_no``.
    """
    strongest = first_per_key(
        evidence, ["row_id"], [evidence_score().desc(), "evidence_no"]
    )
    return strongest.select("row_id", *best_evidence_columns(evidence))


def attach_literature(payload: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add each pair's PMID list, and the PMID, title and year of its strongest evidence, to the payload."""
    return (
        payload.drop(*LITERATURE_COLUMNS)
        .join(
            build_citation_lists(citations(evidence)).select("row_id", "pmids"),
            "row_id",
            "left",
        )
        .join(
            get_strongest_evidence(evidence).select("row_id", *BEST_COLUMNS),
            "row_id",
            "left",
        )
        .fillna({"pmids": NO_IDS_PLACEHOLDER, **dict.fromkeys(BEST_COLUMNS, "")})
    )


def fill_from_searches(
    payload: DataFrame,
    search_hits: DataFrame,
    metadata: DataFrame,
    limit: int | None = None,
    flag_col: str = "filled",
) -> DataFrame:
    """Backfill rows that lack ``best_pmid`` with a search hit's PMID, title and year, and flag them in ``flag_col``.

    If ``limit`` is set, at most that many rows are filled, in ``prediction_no`` order. An existing payload column that
    conflicts with ``flag_col`` is renamed with the suffix ``_delivered``.
    """
    payload = rename_conflicting_columns(payload, [flag_col])
    hit_col, rank_col = (
        unique_column_name(name, payload) for name in ("_hit", "_turn")
    )
    enriched_hits = skew_safe_join(search_hits, metadata, ["pmid"], "left").select(
        "gene", "drug_name", struct("pmid", "title", "pub_year").alias(hit_col)
    )
    joined = payload.join(enriched_hits, ["gene", "drug_name"], "left")
    should_fill = isnull(lenient_id("best_pmid")) & isnotnull(hit_col)
    if limit is not None:
        candidates = joined.filter(should_fill).select("prediction_no", "row_id")
        selected = with_row_number(candidates, [], candidates.columns, rank_col).filter(
            col(rank_col) <= limit
        )
        joined = joined.join(selected, candidates.columns, "left")
        should_fill = isnotnull(rank_col)

    source_fields = {
        "pmids": "pmid",
        "best_pmid": "pmid",
        "best_title": "title",
        "best_year": "pub_year",
    }
    updates = {
        name: expr(
            f"if({flag_col} AND {hit_col}.{field} != '', {hit_col}.{field}, {name})"
        )
        for name, field in source_fields.items()
    }
    return (
        joined.withColumn(flag_col, should_fill)
        .withColumns(updates)
        .drop(hit_col, rank_col)
    )


def explode_pmids(payload: DataFrame) -> DataFrame:
    """Explode ``pmids`` into one row per PMID, stored in the ``pmid`` column."""
    return payload.withColumn("pmid", explode(strict_ids("pmids")))


def fetch_backlog(payload: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return cited PMIDs that have no metadata yet, with counts of the pairs that cite each or use it as best PMID."""
    return (
        explode_pmids(payload)
        .groupBy("pmid")
        .agg(
            count("*").alias("n_pairs"),
            count_if(col("pmid") == col("best_pmid")).alias("n_primary"),
        )
        .join(metadata.select("pmid"), "pmid", "left_anti")
    )


def search_backlog(payload: DataFrame, searches: DataFrame) -> DataFrame:
    """Return pairs with no ``best_pmid`` and no search hit yet, with the query to run and the attempts so far.

    ``searches`` holds parsed search responses, including failed ones.
    """
    attempts = searches.groupBy(
        clean("gene").alias("gene"), clean("drug_name").alias("drug_name")
    ).agg(
        count_distinct("search_id").alias("n_attempts"),
        utc_day("max(searched_at)").alias("last_attempt_day"),
        bool_or(isnotnull("pmid")).alias("found"),
    )
    return (
        payload.filter(col("best_pmid") == "")
        .join(attempts, ["gene", "drug_name"], "left")
        .filter(~col("found").eqNullSafe(True))
        .select(
            "row_id",
            "gene",
            "drug_name",
            fill_template(SEARCH_TERM, gene="gene", drug="drug_name").alias("term"),
            coalesce_zero("n_attempts"),
            "last_attempt_day",
        )
    )


def compute_publication_usage(payload: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each cited publication's pair and gene counts, highest-risk pair and metadata."""
    return (
        explode_pmids(payload)
        .groupBy("pmid")
        .agg(
            count("*").alias("n_pairs"),
            count_if(col("weighted_pred") == 1).alias("n_toxic"),
            count_distinct("gene").alias("n_genes"),
            max_by("row_id", strength()).alias("top_row_id"),
        )
        .join(metadata.select("pmid", "title", "journal", "pub_year"), "pmid", "left")
    )


def normalise_literature_ids(
    evidence: DataFrame, link_base: str = DEFAULT_LINK_BASE
) -> DataFrame:
    """Parse each raw row's PMIDs leniently and strictly, flagging mismatches (e.g. ``12345.0``) as ``suspect``."""
    return evidence.select(
        "evidence_no",
        lenient_id("pmid").alias("primary_pmid"),
        lenient_ids("pmid", "pmid_extra").alias("pmids"),
        array_union(strict_ids("pmid"), strict_ids("pmid_extra")).alias("strict_pmids"),
    ).withColumns(
        {
            "link": publication_link("primary_pmid", link_base),
            "suspect": col("pmids") != col("strict_pmids"),
        }
    )
