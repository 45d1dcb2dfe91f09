"""Fetch missing citations and metadata from the literature service, and refresh the release with them."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from helixrisk.operators.ensemble import DEFAULT_WEIGHTS, Weights
from helixrisk.operators.frames import first_that_holds, unique_column_name
from helixrisk.operators.literature import (
    fetch_backlog,
    fill_from_searches,
    search_backlog,
)
from helixrisk.operators.ranking import first_per_key, with_row_number
from helixrisk.plans import prepared
from helixrisk.plans.quarantine import RELEASE_INPUTS, run_with_quarantine
from helixrisk.plans.release import (
    run_citation_stage,
    publish_release,
    require_verified,
)
from helixrisk.sources.batches import AppendTable
from helixrisk.sources.literature_answers import (
    FIRST_ERROR_STATUS,
    METADATA_COLUMNS,
    parse_search_responses,
    extract_response_items,
    search_hits,
)
from helixrisk.sources.literature_service import (
    IDS_PER_CALL,
    LiteratureService,
    RecordedService,
    Service,
    requested_ids,
    build_search_requests,
    build_summary_requests,
)
from helixrisk.sources.published import (
    current_version,
    publish,
    publish_once,
    publish_report,
)
from helixrisk.sources.tables import TABLES, Inputs
from helixrisk.staging import staged

SEARCHES = "literature_searches"
SUMMARIES = "literature_responses"
RECORDING = "literature_service"


class _ResponseTable:
    """One table of service responses: those provided as inputs, if any, and those fetched into ``folder``."""

    def __init__(
        self, inputs: Inputs, folder: str, table: str, id_column: str, time_column: str
    ):
        spark, spec = inputs.spark, TABLES[table]
        self.columns = list(spec.columns)
        self.fetched = AppendTable(
            spark, f"{folder}/{table}", f"{spec.schema}, request string, run string"
        )
        self.given = (
            inputs.read(table) if inputs.has(table) else self.fetched.read().limit(0)
        ).select(self.columns)
        self.marks = {
            id_column: xxhash64("request", "answered_at"),
            time_column: col("answered_at"),
        }

    def fetch(
        self, requests: DataFrame, service: Service | None, run: str | None
    ) -> DataFrame:
        """Send requests and store all responses, even failures; return requests with ``http_status`` and ``outcome``.

        A large backlog takes days at the service's rate limit, so responses are committed in batches and an
        interruption loses at most one. A named ``run`` skips requests it has already stored, whatever their outcome.
        """
        if service is None:
            return requests.withColumns(
                {"http_status": lit(None).cast("int"), "outcome": lit("planned")}
            )
        audit_columns = self.marks | {"run": lit(run).cast("string")}
        completed = (
            self.fetched.read()
            .filter(col("run") == audit_columns["run"])
            .select("request")
        )
        pending = staged(requests.join(completed, "request", "left_anti"))
        response_batches = []
        num_batches = pending.count() // service.calls_per_landing + 1
        for batch in range(num_batches):
            responses = staged(
                service.call(
                    pending.filter(pmod(xxhash64("request"), lit(num_batches)) == batch)
                )
            )
            rows = responses.withColumns(audit_columns).select(
                *self.columns, "request", "run"
            )
            self.fetched.write(rows, self.fetched.next_batch())
            response_batches.append(responses)
        all_responses = reduce(DataFrame.union, response_batches)
        outcome = first_that_holds(
            {"landed": f"http_status < {FIRST_ERROR_STATUS}"}, "failed"
        )
        return all_responses.select(
            *requests.columns, "http_status", outcome.alias("outcome")
        )


class ResponseStore:
    """All literature service responses so far. Input responses take precedence over those fetched into ``folder``."""

    def __init__(self, inputs: Inputs, folder: str):
        self._searches = _ResponseTable(
            inputs, folder, SEARCHES, "search_id", "searched_at"
        )
        self._summaries = _ResponseTable(
            inputs, folder, SUMMARIES, "response_id", "fetched_at"
        )

    @staticmethod
    def _first(
        provided: DataFrame, fetched: DataFrame, keys: list[str], *order: str
    ) -> DataFrame:
        combined = provided.withColumn("is_fetched", lit(False)).unionByName(
            fetched.withColumn("is_fetched", lit(True))
        )
        return first_per_key(combined, keys, ["is_fetched", *order])

    def hits(self) -> DataFrame:
        """Return the ``pmid`` found for each gene and drug; ``is_fetched`` is false for searches from the inputs."""
        provided, fetched = map(
            search_hits, (self._searches.given, self._searches.fetched.read())
        )
        return self._first(provided, fetched, ["gene", "drug_name"])

    def metadata(self) -> DataFrame:
        """Return one metadata row per publication. Fetched responses are filtered to the ids that were requested."""
        responses = self._summaries.fetched.read()
        requested = responses.select(
            "response_id", explode(requested_ids("request")).alias("pmid")
        )
        fetched = extract_response_items(responses).join(
            requested, requested.columns, "left_semi"
        )
        deduplicated = self._first(
            extract_response_items(self._summaries.given),
            fetched,
            ["pmid"],
            "fetched_at",
            "response_id",
        )
        return deduplicated.select(*METADATA_COLUMNS)

    def _fillable(self, pairs: DataFrame) -> DataFrame:
        """Return the rows without a citation for which a search has found a ``pmid``."""
        return pairs.filter(col("best_pmid") == "").join(
            self.hits(), ["gene", "drug_name"]
        )

    def _search_up_to(
        self,
        limit: int,
        pairs: DataFrame,
        backlog: DataFrame,
        service: Service | None,
        run: str | None,
    ) -> DataFrame:
        """Search in prediction order, capping each batch at the number of hits still needed to reach ``limit``."""
        pending = backlog.join(pairs.select("row_id", "prediction_no"), "row_id")
        deduplicated = first_per_key(
            pending, ["gene", "drug_name"], ["prediction_no", "row_id"]
        )
        queue = staged(
            with_row_number(deduplicated, [], ["prediction_no", "row_id"], "turn")
        )
        results = [
            self._searches.fetch(build_search_requests(queue.limit(0)), None, run)
        ]
        offset = 0
        total = queue.count()
        while (
            offset < total and (remaining := limit - self._fillable(pairs).count()) > 0
        ):
            batch = queue.filter(col("turn").between(offset + 1, offset + remaining))
            results.append(
                self._searches.fetch(build_search_requests(batch), service, run)
            )
            offset = offset + remaining if service else total
        return reduce(DataFrame.unionByName, results)

    def fetch_missing(
        self,
        payload: DataFrame,
        service: Service | None,
        run: str | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Search for pairs without a citation, then fetch metadata for all ids that lack it; return the requests.

        With a ``limit``, searching stops once that many rows can be filled, and only their metadata is fetched.
        """
        order_columns = [] if limit is None else ["prediction_no"]
        pairs = staged(
            payload.select(
                "row_id", "gene", "drug_name", "pmids", "best_pmid", *order_columns
            )
        )
        previous_searches = self._searches.given.unionByName(
            self._searches.fetched.read(), allowMissingColumns=True
        )
        backlog = search_backlog(pairs, parse_search_responses(previous_searches))
        if limit is None:
            search_requests = self._searches.fetch(
                build_search_requests(backlog), service, run
            )
            cited = pairs.select("pmids", "best_pmid").union(
                self._fillable(pairs).select("pmid", "pmid")
            )
        else:
            search_requests = self._search_up_to(limit, pairs, backlog, service, run)
            ranked = with_row_number(
                self._fillable(pairs), [], ["prediction_no", "row_id"], "turn"
            )
            cited = ranked.filter(col("turn") <= limit).selectExpr(
                "pmid AS pmids", "pmid AS best_pmid"
            )
        summary_requests = build_summary_requests(
            fetch_backlog(cited, self.metadata()),
            service.ids_per_call if service else IDS_PER_CALL,
        )
        return search_requests.unionByName(
            self._summaries.fetch(summary_requests, service, run)
        )


def _resolve_service(
    inputs: Inputs, service: LiteratureService | None
) -> Service | None:
    return service or (
        RecordedService(inputs.read(RECORDING)) if inputs.has(RECORDING) else None
    )


def fetch_literature(
    payload: DataFrame,
    inputs: Inputs,
    out: str,
    service: LiteratureService | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Search for pairs without a citation, then fetch metadata for all ids that lack it, and store the responses.

    Responses from earlier runs are reused, so successful requests are never repeated. Without a ``service``, the
    recording in the inputs is replayed. Without either, this is a dry run that publishes the planned requests. With a
    ``limit``, only the requests needed to fill that many rows are sent.
    """
    requests = ResponseStore(inputs, out).fetch_missing(
        payload, _resolve_service(inputs, service), limit=limit
    )
    return publish(requests, f"{out}/literature_calls")


def _filled(
    cited: DataFrame,
    replies: ResponseStore,
    service: Service | None,
    run: str,
    limit: int | None,
) -> DataFrame:
    replies.fetch_missing(cited, service, run, limit)
    hits = staged(replies.hits())
    filled_column, fetched_column = (
        unique_column_name(name, cited) for name in ("_filled", "_fetched")
    )
    source_conditions = {
        "none": "best_pmid = ''",
        "evidence": f"NOT {filled_column}",
        "fetched": fetched_column,
    }
    return (
        fill_from_searches(cited, hits, replies.metadata(), limit, filled_column)
        .join(
            hits.selectExpr("gene", "drug_name", f"is_fetched AS {fetched_column}"),
            ["gene", "drug_name"],
            "left",
        )
        .withColumn("id_source", first_that_holds(source_conditions, "landed"))
        .drop(filled_column, fetched_column)
    )


def refresh_release(
    inputs: Inputs,
    out: str,
    service: LiteratureService | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
    strict: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Publish a release of the input scores with missing citations backfilled; ``id_source`` records their origin.

    An interrupted run resumes without repeating requests whose responses are stored. Responses are stored separately
    per service URL or recording, so a changed recording is queried again. With ``strict``, a failed verification fails
    the run. With a ``limit``, at most that many rows are filled, and requests stop once there are enough results.
    """
    spark = inputs.spark
    recording_tables = [RECORDING] if inputs.has(RECORDING) and not service else []
    source_stamp = inputs.stamp(*recording_tables, address=service and service.base_url)
    response_tables = filter(inputs.has, (SEARCHES, SUMMARIES))
    stamp = inputs.stamp(
        *RELEASE_INPUTS,
        *response_tables,
        weights=weights,
        source=source_stamp,
        limit=limit,
    )
    store = ResponseStore(inputs, f"{out}/replies-{source_stamp}")

    def run_stages() -> DataFrame:
        cited = run_citation_stage(
            prepared.load_predictions(inputs, weights),
            prepared.evidence(inputs),
            out,
            stamp,
        )
        fill_citations = partial(
            _filled, cited, store, _resolve_service(inputs, service), stamp, limit
        )
        filled = publish_once(spark, f"{out}/payload_filled", stamp, fill_citations)
        if not current_version(spark, f"{out}/reports/fill", stamp):
            counts = dict(filled.groupBy("id_source").count().collect())
            report = {
                "filled": counts.get("landed", 0) + counts.get("fetched", 0),
                "by_source": counts,
            }
            publish_report(spark, f"{out}/reports/fill", report, stamp)
        return publish_release(filled, out, stamp)

    release = run_with_quarantine(inputs, out, RELEASE_INPUTS, run_stages, stamp)
    if strict:
        require_verified(spark, out)
    return release
