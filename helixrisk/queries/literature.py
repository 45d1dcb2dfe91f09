"""Literature queries: landed API responses, citations, and the fetch and search backlogs."""

from pyspark.sql import DataFrame, SparkSession

from helixrisk.operators.cards import build_nested_records, with_card
from helixrisk.operators.literature import (
    LITERATURE_COLUMNS,
    normalise_literature_ids,
    compute_publication_usage,
)
from helixrisk.operators.payload import PAIR_KEY
from helixrisk.plans import fetching, literature, prepared
from helixrisk.queries.workspace import create_run
from helixrisk.sources.literature_service import LiteratureService
from helixrisk.sources.tables import Inputs

SERVICE_SETTING = "spark.helixrisk.literature.url"


def literature_metadata_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed summary responses into one metadata row per publication."""
    return literature.load_metadata(*create_run(spark, data_dir))


def literature_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed search responses into one literature id per gene-drug pair."""
    return literature.load_search_hits(*create_run(spark, data_dir))


def fill_missing_literature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload's literature columns, backfilling rows without a best id from search hits and metadata."""
    inputs, out = create_run(spark, data_dir)
    filled = literature.fill_literature(
        prepared.load_cited_payload(inputs), inputs, out
    )
    return filled.select(*PAIR_KEY, *LITERATURE_COLUMNS, "filled")


def literature_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cited ids whose metadata has not been ingested yet, so that each is fetched only once."""
    inputs, out = create_run(spark, data_dir)
    return literature.list_fetch_backlog(prepared.load_cited_pairs(inputs), inputs, out)


def literature_search_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs that still lack a best citation, with their search query and previous attempts."""
    inputs, out = create_run(spark, data_dir)
    return literature.list_search_backlog(
        prepared.load_cited_pairs(inputs), inputs, out
    )


def _get_literature_service(spark: SparkSession) -> LiteratureService | None:
    url = spark.conf.get(SERVICE_SETTING, None)
    return LiteratureService(url) if url else None


def literature_live_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send rate-limited requests for both backlogs and return each request with its outcome.

    The service URL is read from the Spark config ``spark.helixrisk.literature.url``. If it is unset, recorded responses
    are replayed from the ``literature_service`` table; if that is also missing, every outcome is ``planned``.
    """
    inputs, out = create_run(spark, data_dir)
    return fetching.fetch_literature(
        prepared.load_cited_pairs(inputs), inputs, out, _get_literature_service(spark)
    )


def literature_refresh_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and backfill missing citations, then return the verified release with the source id columns."""
    return fetching.refresh_release(
        *create_run(spark, data_dir), _get_literature_service(spark)
    ).select(
        *"row_id prediction_no gene drug_name weighted_prob weighted_pred".split(),
        *LITERATURE_COLUMNS,
        *"id_source summary evidence_support scored_at gene_name gene_id drug_name_curated drug_name_registry".split(),
        *"drug_norm pmid pmid_extra pmid_n publication_year curation_year".split(),
    )


def evidence_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evidence card for each release row, with citations resolved against the ingested metadata."""
    inputs = Inputs(spark, data_dir)
    return with_card(
        literature.with_resolved_citations(prepared.release(inputs), inputs)
    ).select("row_id", "card.*")


def release_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each release row to a nested record for the front end: percentages, decisions, card and citations."""
    inputs = Inputs(spark, data_dir)
    return build_nested_records(
        literature.with_resolved_citations(prepared.release(inputs), inputs)
    )


def publication_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each publication to the findings that cite it, for example to assess the impact of a correction."""
    inputs = Inputs(spark, data_dir)
    return compute_publication_usage(
        prepared.load_cited_pairs(inputs), prepared.metadata(inputs)
    )


def literature_id_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise raw literature ids into citation lists and links, flagging rows where strict extraction differs."""
    return normalise_literature_ids(Inputs(spark, data_dir).read("evidence"))
