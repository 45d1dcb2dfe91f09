"""Test that a release preserves every input column, even when its name collides with an internal one."""

import inspect
import re

import pytest

from helixrisk.operators import (
    ensemble,
    evidence,
    frames,
    joins,
    literature,
    payload,
    ranking,
)
from helixrisk.plans import fetching, release
from helixrisk.sources.published import read_published
from helixrisk.sources.tables import TABLES, Inputs
from tests.support import BASE_TIMESTAMP, write_input_tables, rows, score


def collect_internal_column_names() -> list[str]:
    """Return the quoted names and SQL aliases in the release code, plus edge cases such as two case variants."""
    source = "".join(
        map(
            inspect.getsource,
            (ensemble, evidence, frames, joins, literature, payload, ranking, fetching),
        )
    )
    source_names = {
        "".join(groups) for groups in re.findall(r'"([a-z_]+)"| AS ([a-z_]+)', source)
    }
    declared_columns = {
        *TABLES["evidence"].columns,
        *TABLES["scored_predictions"].columns,
    }
    edge_case_names = set(
        "_p_net _y_net _reason _reason_ summary_gold pmids_delivered Summary REASON a.b`c".split()
    )
    return sorted(
        (source_names - declared_columns - {"summary", "reason"}) | edge_case_names
    )


@pytest.fixture(scope="module")
def extras() -> dict[str, dict[str, str]]:
    return {
        side: {name: f"{side}: {name}" for name in collect_internal_column_names()}
        for side in ("score", "finding")
    }


@pytest.fixture
def clashing(spark, tmp_path, extras) -> Inputs:
    search_record = {
        "search_id": 1,
        "gene": "A",
        "drug_name": "x",
        "searched_at": BASE_TIMESTAMP,
        "http_status": 200,
    }
    input_dir = write_input_tables(
        tmp_path,
        scored_predictions=[
            score(i, gene, "x", 0.9) | extras["score"]
            for i, gene in enumerate(["A", ""])
        ],
        evidence=[
            {"evidence_no": i, "gene": gene, "drug_name": "x"} | extras["finding"]
            for i, gene in enumerate(["A", ""])
        ],
        literature_searches=[
            search_record | {"body": '{"esearchresult": {"idlist": ["55555"]}}'}
        ],
    )
    return Inputs(spark, input_dir)


def assert_input_values_preserved(
    row: dict, input_values: dict[str, str], suffix: str
) -> None:
    column_by_value = {value: column for column, value in row.items()}
    for name, value in input_values.items():
        assert re.fullmatch(rf"{re.escape(name)}({suffix})*", column_by_value[value])


def test_refreshed_release_and_quarantine_preserve_all_input_values(
    spark, clashing, extras, out
):
    assert {
        "filled",
        "is_fetched",
        "_row_id",
        "_tag",
        "weighted_prob",
        "id_source",
    } <= set(collect_internal_column_names())
    (row,) = rows(fetching.refresh_release(clashing, out, strict=True, limit=5))
    assert_input_values_preserved(row, extras["score"], "_delivered")
    assert_input_values_preserved(row, extras["finding"], "_gold")
    assert (row["REASON"], row["filled"], row["filled_gold"]) == (
        "score: REASON",
        "score: filled",
        "finding: filled",
    )
    assert (row["pmids"], row["id_source"], row["weighted_pred"]) == (
        "55555",
        "landed",
        1,
    )

    for table, side in {"scored_predictions": "score", "evidence": "finding"}.items():
        (rejected,) = rows(read_published(spark, f"{out}/quarantine/{table}"))
        assert_input_values_preserved(rejected, extras[side], "_delivered")
        assert rejected["reason"] == "gene_blank"
