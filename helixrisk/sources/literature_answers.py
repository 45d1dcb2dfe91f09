"""Parse landed literature service responses with Spark's JSON functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, regexp_replace

from helixrisk.functions.text import clean, is_blank, trimmed
from helixrisk.operators.frames import first_that_holds, filter_without_pushdown
from helixrisk.operators.ranking import first_per_key

FIRST_ERROR_STATUS = 400
METADATA_COLUMNS = ("pmid", "title", "journal", "pub_year", "response_id")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RESULT = "_parsed.document.result"
_ID_LIST = "_parsed.document.esearchresult.idlist"
_ITEM_FIELDS = ("title", "fulljournalname", "source", "pubdate")


def _parse_json_body(body: Column, schema: str) -> Column:
    """Parse a response body; ``complete`` is null unless the whole body is a single JSON value.

    Spark stops reading after the first value and returns partial results for a truncated body. The body is therefore
    wrapped in an envelope whose last field is only reached if the body is complete and has no trailing content.
    """
    envelope = concat(lit('{"document":'), body, lit(',"complete":true}'))
    return from_json(
        envelope, f"document struct<{schema}>, complete boolean", _STRICT_JSON
    )


def _non_empty_string_sql(value: str) -> str:
    """Build SQL that returns a JSON value if it is a non-empty string, and null otherwise."""
    return f"if(schema_of_variant({value}) = 'STRING' AND string({value}) != '', string({value}), NULL)"


def _failure_conditions(result_field: str) -> dict[str, str]:
    return {
        "no_answer": "http_status IS NULL",
        "http_error": f"http_status >= {FIRST_ERROR_STATUS}",
        "unparsable": "_parsed.complete IS NULL",
        "no_result": f"{result_field} IS NULL",
    }


def _validate_responses(responses: DataFrame) -> DataFrame:
    # Map values are returned as JSON text. Pad string values so that a quoted "{...}" is not mistaken for an object.
    body = regexp_replace("body", r'("[0-9]++"\s*+:\s*+")', "$1 ")
    parsed_df = responses.withColumn(
        "_parsed", _parse_json_body(body, "result: map<string, string>")
    )
    return parsed_df.withColumn(
        "reason", first_that_holds(_failure_conditions(_RESULT))
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid summary responses, unchanged, with a failure ``reason``."""
    return filter_without_pushdown(
        _validate_responses(responses), "reason IS NOT NULL"
    ).select(*responses.columns, "reason")


def extract_response_items(responses: DataFrame) -> DataFrame:
    """Return one row per publication in each valid summary response, with ``fetched_at`` and the metadata columns."""
    # For duplicate JSON keys, keep the last entry, which comes first once the entries are reversed.
    dedup_sql = """if(size(array_distinct(names)) = size(names), members,
        filter(members, (member, place) -> array_position(names, member.key) = place + 1))"""
    title, journal_name, source, pub_date = (
        _non_empty_string_sql(f"item.{name}") for name in _ITEM_FIELDS
    )
    lineage_columns = ("response_id", "fetched_at")
    return (
        _validate_responses(responses)
        .selectExpr(
            *lineage_columns,
            f"if(reason IS NULL, reverse(map_entries({_RESULT})), NULL) AS members",
        )
        .selectExpr("*", "members.key AS names")
        .selectExpr(*lineage_columns, f"inline({dedup_sql})")
        .filter(col("key").rlike(r"\A[0-9]+\z") & col("value").rlike(r'\A\{\s*"'))
        .withColumn(
            "item",
            from_json("value", ", ".join(f"{name} variant" for name in _ITEM_FIELDS)),
        )
        .selectExpr(
            "key AS pmid",
            f"{trimmed.sql(title)} AS title",
            f"nullif({trimmed.sql(f'coalesce({journal_name}, {source})')}, '') AS journal",
            f"nullif(substring_index({pub_date}, ' ', 1), '') AS pub_year",
            *lineage_columns,
        )
    )


def extract_publication_metadata(responses: DataFrame) -> DataFrame:
    """Return one row per publication, entirely from its earliest response. Later responses never overwrite it."""
    return first_per_key(
        extract_response_items(responses), ["pmid"], ["fetched_at", "response_id"]
    ).select(*METADATA_COLUMNS)


def parse_search_responses(searches: DataFrame) -> DataFrame:
    """Add ``pmid`` (the first id returned, if any) and ``reason`` (set if invalid) to each search response."""
    blank_conditions = {
        "gene_blank": is_blank.sql("gene"),
        "drug_blank": is_blank.sql("drug_name"),
    }
    return (
        searches.withColumn(
            "_parsed",
            _parse_json_body(
                col("body"), "esearchresult: struct<idlist: array<variant>>"
            ),
        )
        .withColumn(
            "reason", first_that_holds(_failure_conditions(_ID_LIST) | blank_conditions)
        )
        .selectExpr(
            "*",
            f"if(reason IS NULL, {_non_empty_string_sql(f'get({_ID_LIST}, 0)')}, NULL) AS pmid",
        )
        .drop("_parsed")
    )


def failed_searches(searches: DataFrame) -> DataFrame:
    """Return the invalid search responses, unchanged, with a ``reason``. An empty result is not a failure."""
    return filter_without_pushdown(
        parse_search_responses(searches), "reason IS NOT NULL"
    ).drop("pmid")


def search_hits(searches: DataFrame) -> DataFrame:
    """Return the ``pmid`` found by the earliest successful search for each gene and drug."""
    hits_df = filter_without_pushdown(
        parse_search_responses(searches), "pmid IS NOT NULL"
    )
    cleaned_df = hits_df.withColumns(
        {"gene": clean("gene"), "drug_name": clean("drug_name")}
    )
    earliest_df = first_per_key(
        cleaned_df, ["gene", "drug_name"], ["searched_at", "search_id"]
    )
    return earliest_df.select("gene", "drug_name", "pmid", "search_id")
