"""Tests that token deduplication keeps partition sizes bounded."""

from pyspark.sql.functions import spark_partition_id

from helixrisk.operators import signals
from tests.support import collect_tuples


def test_partition_count_scales_with_line_count_and_splits_large_genome(
    spark, monkeypatch
):
    monkeypatch.setattr(signals, "LINES_PER_TASK", 100)
    lines_df = spark.range(1_010).selectExpr(
        "id DIV 1000 AS upload_id",
        "id AS line_no",
        r"concat('1\t5\trs', id, '\tA\tC\t.\t.\tGENE=G') AS line",
    )
    duplicated_df = lines_df.union(lines_df)
    partition_sizes = [
        size
        for _, size in collect_tuples(
            signals.signals(duplicated_df).groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) > 15 and max(partition_sizes) < 150
    counts = collect_tuples(signals.count_signals(duplicated_df))
    assert counts == [
        (0, 1000, 1000, 0, 1000, 0, 1, 1003, 0),
        (1, 10, 10, 0, 10, 0, 1, 13, 0),
    ]
