"""Tests that each named query matches its reference SQL, if any, on the sample tables plus edge-case rows."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from helixrisk.queries.catalogue import discover_queries
from tests.support import assert_same_rows, rows, sql_rows


def _collect_queries_with_sql() -> list:
    cases = []
    for name, query in discover_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            cases.append(pytest.param(query, sql, id=name))
    return cases


@pytest.mark.parametrize(("query", "sql"), _collect_queries_with_sql())
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = sql_rows(data_dir, sql)
    assert expected
    assert_same_rows(rows(query(spark, data_dir)), expected)
