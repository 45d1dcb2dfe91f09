"""Check that the corpus queries expressible in SQL return the same rows as their reference SQL in DuckDB."""

import duckdb
import pytest

from helixrisk.llm import queries, queries_sql
from tests.support import assert_same_rows, rows, sample_dir


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "embedding_groups",
        "repeated_passages",
        "strongest_collocations",
        "benchmark_overlap",
    ],
)
def test_query_matches_reference_sql(spark, name):
    data_dir = sample_dir("sf0.001")
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = (
            connection.sql(getattr(queries_sql, name.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(rows(getattr(queries, name)(spark, data_dir)), expected)
