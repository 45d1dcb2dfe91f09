"""Build nested evidence cards and full records from summarised rows for the front end."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    posexplode,
    rint,
    sort_array,
    struct,
)

from helixrisk.functions.expressions import literal
from helixrisk.functions.identifiers import (
    DEFAULT_LINK_BASE,
    lenient_ids,
    publication_link,
)
from helixrisk.functions.text import clean, first_clean, or_empty
from helixrisk.functions.wording import percent, snippet_text
from helixrisk.operators.ensemble import MODELS
from helixrisk.operators.frames import with_text_columns
from helixrisk.operators.joins import skew_safe_join

DEFAULT_HEADLINE = "Clinical Evidence"
CITATIONS_TYPE = (
    "array<struct<pmid:string,title:string,journal:string,year:string,url:string>>"
)


def resolve_citations(
    release: DataFrame, metadata: DataFrame, link_base: str = DEFAULT_LINK_BASE
) -> DataFrame:
    """Return ``row_id``, ``place`` (zero-based, best PMID first) and ``citation`` per release row and cited PMID.

    PMIDs without metadata are still included.
    """
    cited_pmids = release.select(
        "row_id", posexplode(lenient_ids("best_pmid", "pmids")).alias("place", "pmid")
    )
    citation = struct(
        "pmid",
        or_empty("title").alias("title"),
        or_empty("journal").alias("journal"),
        or_empty("pub_year").alias("year"),
        publication_link("pmid", link_base).alias("url"),
    )
    return skew_safe_join(cited_pmids, metadata, ["pmid"], "left").select(
        "row_id", "place", citation.alias("citation")
    )


def with_citations(release: DataFrame, citations: DataFrame) -> DataFrame:
    """Collect each row's resolved citations into an ordered ``citations`` array."""
    citation_arrays = citations.groupBy("row_id").agg(
        sort_array(collect_list(struct("place", "citation")))["citation"].alias(
            "citations"
        )
    )
    return release.join(citation_arrays, "row_id", "left")


def with_card(rows: DataFrame) -> DataFrame:
    """Add the ``card`` struct to summarised rows. Rows without literature get a card without citations."""
    source_expr = "citations" if "citations" in rows.columns else "NULL"
    citations = f"coalesce({source_expr}, cast(array() AS {CITATIONS_TYPE}))"
    primary_citation = f"get({citations}, 0)"
    fields = {
        "headline": first_clean.sql(
            "phenotype_category", "phenotype_dominant", literal(DEFAULT_HEADLINE)
        ),
        "snippet": snippet_text.sql(),
        "notes": clean.sql("notes"),
        "strength": clean.sql("evidence_strength"),
        "significance": clean.sql("significance"),
        "pmids": f"{citations}.pmid",
        "primary_pmid": or_empty.sql(f"{primary_citation}.pmid"),
        "title": f"coalesce(nullif(best_title, ''), {primary_citation}.title, '')",
        "year": f"coalesce(nullif(best_year, ''), {primary_citation}.year, '')",
        "journal": or_empty.sql(f"{primary_citation}.journal"),
        "link": f"{primary_citation}.url",
        "citations": citations,
    }
    card = expr(
        "struct("
        + ", ".join(f"{value} AS {name}" for name, value in fields.items())
        + ")"
    )
    return with_text_columns(rows, ["best_title", "best_year"]).withColumn("card", card)


def build_nested_records(rows: DataFrame) -> DataFrame:
    """Convert summarised rows to the front-end schema: ``row_id``, percentages, decisions and the evidence card."""
    text_cols = (
        "phenotype_category",
        "phenotype_dominant",
        "significance",
        "evidence_strength",
        "sentence",
        "notes",
    )
    decision_cols = {"ensemble": "weighted_pred"} | {
        name: f"y_{name}" for name in MODELS
    }
    return with_card(rows).select(
        "row_id",
        "gene",
        col("drug_name").alias("drug"),
        "summary",
        percent("weighted_prob").alias("ensemble_probability"),
        struct(
            *(
                rint(column).try_cast("int").alias(name)
                for name, column in decision_cols.items()
            )
        ).alias("decisions"),
        struct(*(percent(f"p_{name}").alias(name) for name in MODELS)).alias(
            "probabilities"
        ),
        col("evidence_support").alias("evidence"),
        array("card").alias("evidence_details"),
        *(clean(name).alias(name) for name in text_cols),
        col("card.pmids").alias("pmids"),
    )
