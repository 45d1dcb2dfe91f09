"""Jobs that serve export requests from a release."""

import re
from functools import partial

from pyspark.sql import DataFrame

from helixrisk.errors import InvalidInputError
from helixrisk.operators.exports import (
    EXPORT_KEY,
    detail_exports,
    build_request_status,
    toxic_exports,
)
from helixrisk.sources.published import publish, publish_by_key
from helixrisk.sources.tables import TABLES, Inputs
from helixrisk.staging import staged, run_concurrently


def _publish_status(release: DataFrame, inputs: Inputs, out: str) -> DataFrame:
    """Publish each request's status. Unknown names and empty exports are reported without blocking other requests."""
    return publish(
        build_request_status(inputs.read("export_requests"), release),
        f"{out}/export_status",
    )


def export_toxic(payload: DataFrame, inputs: Inputs, out: str) -> DataFrame:
    """Write each requested gene's toxic interactions as CSV, most probable first, and publish the request statuses."""

    def write_exports() -> DataFrame:
        rows = staged(toxic_exports(inputs.read("export_requests"), payload))
        publish_by_key(
            rows, f"{out}/toxic_exports", ["gene_key"], "csv", order=["position"]
        )
        return rows

    return run_concurrently(
        inputs.spark, write_exports, partial(_publish_status, payload, inputs, out)
    )[0]


def export_details(payload: DataFrame, inputs: Inputs, out: str) -> DataFrame:
    """Write each requested pair's evidence, scores and citations as CSV, and publish the request statuses."""

    def write_exports() -> DataFrame:
        rows = staged(detail_exports(inputs.read("export_requests"), payload))
        publish_by_key(rows, f"{out}/detail_exports", EXPORT_KEY, "csv")
        return rows

    return run_concurrently(
        inputs.spark, write_exports, partial(_publish_status, payload, inputs, out)
    )[0]


def export_one(
    payload: DataFrame, out: str, gene: str, drug: str | None = None
) -> DataFrame:
    """Write one gene's toxic interactions, or one pair's details, as CSV. An unknown name fails the run."""
    request = payload.sparkSession.createDataFrame(
        [(1, gene, drug)], TABLES["export_requests"].schema
    )
    status_row = build_request_status(request, payload).first()
    if status_row.file_name is None:
        raise InvalidInputError(
            f"Cannot export gene {gene!r} and drug {drug!r}: {status_row.status}"
        )
    rows = (
        toxic_exports(request, payload).orderBy("position")
        if status_row.mode == "toxic"
        else detail_exports(request, payload)
    )
    # Drug names may contain slashes and other characters that are unsafe in a path.
    folder = re.sub(r"[^\w-]", "_", status_row.file_name.removesuffix(".csv"))
    return publish(rows.drop(*EXPORT_KEY), f"{out}/{folder}", "csv")
