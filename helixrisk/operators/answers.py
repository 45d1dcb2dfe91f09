"""Route chat questions about an analysis and build their replies and citations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from helixrisk.functions.identifiers import DEFAULT_LINK_BASE, NO_IDS_PLACEHOLDER
from helixrisk.functions.text import trimmed
from helixrisk.functions.wording import DOWNLOAD_REPLY, answer_text
from helixrisk.operators.cards import resolve_citations, with_card, with_citations
from helixrisk.operators.frames import first_that_holds
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.payload import summarise
from helixrisk.operators.uploads import STORED_ROUTE

CITATIONS_PER_RECORD = 3


def route_questions(questions: DataFrame, upload_registry: DataFrame) -> DataFrame:
    """Return distinct questions with a ``status`` and the route, scope and record count of their analysis, if any."""
    analyses = upload_registry.filter(col("status") == "ok").select(
        "upload_id", "route", "scope", "n_records"
    )
    is_invalid = f"upload_id IS NULL OR {trimmed.sql('message')} = ''"
    status_rules = {
        "invalid": is_invalid,
        "not_found": "scope IS NULL",
        "download": "contains(lower(message), 'download')",
    }
    return (
        skew_safe_join(
            questions.select("question_id", "upload_id", "message").distinct(),
            analyses,
            ["upload_id"],
            "left",
        )
        .withColumn("status", first_that_holds(status_rules, "answered"))
        .withColumn("n_records", expr("if(status = 'invalid', NULL, n_records)"))
    )


def filter_referenced_uploads(uploads: DataFrame, questions: DataFrame) -> DataFrame:
    """Keep the uploads referenced by at least one question. Other uploads cannot affect an answer."""
    requests = uploads.select("upload_id", "file_name", "drug_query")
    return requests.join(
        questions.select("upload_id").distinct(), "upload_id", "left_semi"
    )


def filter_answerable(routed_questions: DataFrame) -> DataFrame:
    """Keep the routed questions that are answered from records."""
    return routed_questions.filter(col("status") == "answered")


def compose_replies(
    routed_questions: DataFrame, top_records: DataFrame, payload: DataFrame
) -> DataFrame:
    """Return ``question_id``, ``status``, ``row_ids`` and ``reply`` for each question.

    ``payload`` must include the literature columns. Each record's text is rendered once per route, regardless of how
    many questions reference it.
    """
    is_stored_route = col("route") == STORED_ROUTE
    referenced_records = payload.join(
        top_records.select("row_id", "route").distinct(), "row_id"
    ).withColumns(
        {
            name: when(is_stored_route, col(name)).otherwise(NO_IDS_PLACEHOLDER)
            for name in ("pmids", "best_pmid")
        }
    )
    paragraphs = summarise(referenced_records).select(
        "row_id", "route", answer_text().alias("text")
    )
    reply_parts = (
        skew_safe_join(top_records, paragraphs, ["row_id", "route"])
        .groupBy("question_id")
        .agg(sort_array(collect_list(struct("rank", "row_id", "text"))).alias("parts"))
    )
    reply = when(col("status") == "download", DOWNLOAD_REPLY).otherwise(
        array_join("parts.text", "\n\n")
    )
    return routed_questions.join(reply_parts, "question_id", "left").select(
        "question_id",
        "status",
        coalesce("parts.row_id", array()).alias("row_ids"),
        reply.alias("reply"),
    )


def build_reply_citations(
    top_records: DataFrame,
    payload: DataFrame,
    metadata: DataFrame,
    link_base: str = DEFAULT_LINK_BASE,
) -> DataFrame:
    """Return each answer's citations: the first three per record, deduplicated and numbered by ``position``."""
    stored_route_records = top_records.filter(col("route") == STORED_ROUTE)
    referenced_records = payload.join(
        stored_route_records.select("row_id").distinct(), "row_id", "left_semi"
    )
    top_citations = resolve_citations(referenced_records, metadata, link_base).filter(
        col("place") < CITATIONS_PER_RECORD
    )
    display_citations = transform(
        "card.citations",
        lambda citation: struct(
            citation["pmid"].alias("pmid"),
            when(citation["title"] != "", citation["title"])
            .otherwise(col("card.title"))
            .alias("title"),
            when(citation["journal"] != "", citation["journal"]).alias("journal"),
            when(citation["year"] != "", citation["year"]).alias("year"),
            citation["url"].alias("url"),
        ),
    )
    cards = with_card(
        with_citations(summarise(referenced_records), top_citations)
    ).select("row_id", display_citations.alias("shown"))
    ranked_citations = flatten(
        sort_array(collect_list(struct("rank", "shown")))["shown"]
    )
    return (
        skew_safe_join(stored_route_records, cards, ["row_id"])
        .groupBy("question_id")
        .agg(array_distinct(ranked_citations).alias("cited"))
        .select("question_id", posexplode("cited").alias("place", "citation"))
        .select("question_id", (col("place") + 1).alias("position"), "citation.*")
    )
