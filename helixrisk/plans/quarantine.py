"""Setting unusable input rows aside under ``<out>/quarantine/<table>``, with their original values and a ``reason``."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from helixrisk.errors import InvalidInputError
from helixrisk.operators.ensemble import invalid_predictions
from helixrisk.operators.evidence import unresolved_evidence
from helixrisk.operators.examples import find_undecodable_examples
from helixrisk.plans import prepared
from helixrisk.sources.literature_answers import failed_responses, failed_searches
from helixrisk.sources.published import publish, publish_once
from helixrisk.sources.tables import TABLES, Inputs
from helixrisk.staging import run_concurrently

RELEASE_INPUTS = ("scored_predictions", "evidence")

_INVALID_ROW_FILTERS = {
    "evidence": unresolved_evidence,
    "scored_predictions": invalid_predictions,
    "literature_responses": failed_responses,
    "literature_searches": failed_searches,
}


def quarantine(
    inputs: Inputs,
    out: str,
    table: str,
    stamp: str | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Publish one input's invalid rows. Feature rows are decoded with ``codes``, defaulting to the inputs' lookup."""

    def find_invalid_rows() -> DataFrame:
        rows = inputs.read(table)
        if table == "ml_examples":
            return find_undecodable_examples(
                rows, prepared.lookup(inputs) if codes is None else codes
            )
        return _INVALID_ROW_FILTERS[table](rows)

    folder = f"{out}/quarantine/{table}"
    return (
        publish(find_invalid_rows(), folder)
        if stamp is None
        else publish_once(inputs.spark, folder, stamp, find_invalid_rows)
    )


def run_with_quarantine[Result](
    inputs: Inputs,
    out: str,
    tables: Sequence[str],
    task: Callable[[], Result],
    stamp: str | None = None,
    codes: DataFrame | None = None,
) -> Result:
    """Run ``task`` and return its result, concurrently quarantining the invalid rows of ``tables``."""
    quarantine_tasks = (
        partial(quarantine, inputs, out, table, stamp, codes) for table in tables
    )
    return run_concurrently(inputs.spark, task, *quarantine_tasks)[0]


def screen_inputs(inputs: Inputs, out: str, strict: bool = False) -> DataFrame:
    """Quarantine all invalid evidence, feature and score rows, and return each one's source, row number and reason.

    With ``strict``, the first invalid row fails the run.
    """
    tables = ("evidence", "ml_examples", "scored_predictions")
    quarantined = run_concurrently(
        inputs.spark, *(partial(quarantine, inputs, out, table) for table in tables)
    )
    rejects_per_table = (
        rows.select(
            lit(table).alias("source"),
            col(TABLES[table].position).alias("row_no"),
            "reason",
        )
        for table, rows in zip(tables, quarantined, strict=True)
    )
    rejects = reduce(DataFrame.unionByName, rejects_per_table)
    if strict and (first_reject := rejects.orderBy("source", "row_no").first()):
        raise InvalidInputError(
            f"Row {first_reject.row_no} of {first_reject.source} cannot be used: {first_reject.reason}"
        )
    return rejects
