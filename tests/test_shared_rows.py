"""Tests for publishing wide rows that are shared by many keys."""

from pathlib import Path

import pytest

from helixrisk.sources import published
from tests.support import collect_tuples


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_repeated_wide_rows_are_stored_compactly_and_round_trip(
    spark, out, monkeypatch, file_format
):
    monkeypatch.setattr(published, "COPIES_PER_TASK", 500)
    links_df = spark.range(3_000).selectExpr(
        "id DIV 10 AS upload_id", "string(id % 10) AS row_id"
    )
    text_expr = "array_join(transform(sequence(1, 16), at -> sha2(concat(id, '-', at), 256)), '')"
    wide_df = spark.range(11).selectExpr(
        "string(id) AS row_id", f"{text_expr} AS `long.text`"
    )
    published_df = published.publish_joined_by_key(
        links_df, wide_df, "row_id", out, ["upload_id"], file_format
    )
    expected_df = links_df.join(wide_df, "row_id")
    assert collect_tuples(published_df) == collect_tuples(expected_df)
    assert collect_tuples(
        published.read_by_key(spark, out, upload_id=7)
    ) == collect_tuples(expected_df.filter("upload_id = 7"))
    assert sum(file.stat().st_size for file in Path(out).rglob("part-*")) < 50 * 3_000
