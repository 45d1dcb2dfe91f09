"""Clients for an E-utilities literature service: a rate-limited HTTP client and one that replays recorded responses.

Requests run in tasks, over a fixed number of partitions (``lanes``) that share the service's rate limit. Responses are
returned raw, in the shape of the landed tables, so parsing them never depends on the network.
"""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    current_timestamp,
    floor,
    lit,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from helixrisk.operators.ranking import first_per_key, with_row_number

SEARCH, SUMMARY = "search", "summary"
# The service's two endpoints, relative to its base URL.
SEARCH_PATH = "esearch.fcgi?db=pubmed&retmode=json&retmax=1&term="
SUMMARY_PATH = "esummary.fcgi?db=pubmed&retmode=json&id="
IDS_PER_CALL = 200
TIMEOUT_SECONDS = 10
RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

ServiceResponse = tuple[int | None, str | None]


def http_get(url: str) -> ServiceResponse:
    """Send a GET request and return the status and body, or ``(None, None)`` if there is no response."""
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def build_search_requests(pairs_df: DataFrame) -> DataFrame:
    """Build one request per distinct search backlog pair: ``kind``, ``gene``, ``drug_name``, ``n_ids``, ``request``."""
    request = concat(lit(SEARCH_PATH), url_encode("term"))
    requests_df = pairs_df.select(
        lit(SEARCH).alias("kind"),
        "gene",
        "drug_name",
        lit(0).alias("n_ids"),
        request.alias("request"),
    )
    return requests_df.distinct()


def build_summary_requests(
    ids_df: DataFrame, ids_per_call: int = IDS_PER_CALL
) -> DataFrame:
    """Build one request per ``ids_per_call`` distinct PMIDs, with the same columns as :func:`build_search_requests`."""
    null_string = lit(None).cast("string")
    return (
        with_row_number(ids_df.select("pmid").distinct(), [], ["pmid"], "position")
        .groupBy(floor((col("position") - 1) / ids_per_call))
        .agg(sort_array(collect_list(url_encode("pmid"))).alias("ids"))
        .select(
            lit(SUMMARY).alias("kind"),
            null_string.alias("gene"),
            null_string.alias("drug_name"),
            size("ids").alias("n_ids"),
            concat(lit(SUMMARY_PATH), array_join("ids", ",")).alias("request"),
        )
    )


def requested_ids(request_col: str) -> Column:
    """Extract the array of PMIDs from a summary request."""
    return transform(
        split(substring_index(request_col, "=", -1), ","), lambda pmid: url_decode(pmid)
    )


@dataclass(frozen=True)
class LiteratureService:
    """HTTP client limited to an average of one request per ``pause`` seconds across all partitions."""

    base_url: str
    pause: float = 0.35
    lanes: int = 2
    attempts: int = 3
    calls_per_landing: int = 2_000
    ids_per_call: int = IDS_PER_CALL
    get: Callable[[str], ServiceResponse] = http_get

    def _ask(self, request: str) -> ServiceResponse:
        for attempt in range(self.attempts):
            time.sleep(self.pause * self.lanes * 2**attempt)
            status, body = self.get(f"{self.base_url.rstrip('/')}/{request}")
            if status not in RETRYABLE_STATUSES:
                break
        return status, body

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Add ``http_status``, ``body`` and ``answered_at``. Materialize the result, or each action resends requests."""

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, request in enumerate(batch["request"].to_pylist()):
                    status, body = self._ask(request)
                    yield (
                        batch.slice(i, 1)
                        .append_column("http_status", pa.array([status], pa.int32()))
                        .append_column("body", pa.array([body], pa.string()))
                        .append_column("answered_at", pa.array([datetime.now(UTC)]))
                    )

        schema = f"{requests_df.schema.toDDL()}, http_status int, body string, answered_at timestamp"
        return requests_df.repartition(self.lanes, "request").mapInArrow(
            fetch_partition, schema
        )


@dataclass(frozen=True)
class RecordedService:
    """Offline client that replays the first recorded response to each request, or nulls if there is none."""

    recording: DataFrame
    calls_per_landing: int = 100_000_000
    ids_per_call: ClassVar[int] = 1

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Add ``http_status``, ``body`` and ``answered_at``, like :meth:`LiteratureService.call`."""
        path = when(col("kind") == SEARCH, SEARCH_PATH).when(
            col("kind") == SUMMARY, SUMMARY_PATH
        )
        entries_df = self.recording.withColumn(
            "request", concat(path, url_encode("request"))
        )
        responses_df = first_per_key(entries_df, ["request"], ["entry_no"]).select(
            "request", "http_status", "body"
        )
        return requests_df.join(responses_df, "request", "left").withColumn(
            "answered_at", current_timestamp()
        )


Service = LiteratureService | RecordedService
