"""Tests for sharding by range partitioning on sampled boundaries."""

import zlib
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from helixrisk.llm import queries
from helixrisk.llm.hamming import signed
from helixrisk.llm.ranges import OVERFULL_FACTOR, compute_range_partitions
from helixrisk.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import (
    documents,
    sort_null_safe,
    collect_sorted,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import sample_dir, read_table_rows


def assert_contiguous_slots(sharded_pdf: pd.DataFrame) -> None:
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_hot_key_is_split_across_shards_and_small_groups_are_not(
    spark, out, monkeypatch
):
    monkeypatch.setattr("helixrisk.llm.sharding.RANGE_BYTES", 100_000)
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, repeat('hot', 40), repeat(concat(id % 5000, ' '), 1 + id % 50)) AS text",
    )
    sharded_df = shard_documents(docs_df, 12)
    plan = (
        sharded_df.sortWithinPartitions("shard", "slot")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and plan.count("Exchange") == 1
    write_shards(sharded_df, out)
    files = sorted(Path(out).glob("shard=*/*.parquet"))
    written_pdf = pd.concat(
        pd.read_parquet(file).assign(shard=file.parent.name) for file in files
    )

    assert sorted(written_pdf.doc_id) == list(range(30_000)) and len(files) >= 3 * 12
    assert (
        written_pdf.slot.to_numpy()
        == written_pdf.groupby("shard").cumcount().to_numpy()
    ).all()
    sizes = written_pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 12 and sizes.max() < 1.05 * sizes.min()
    assert list(
        written_pdf.groupby("text")
        .shard.nunique()
        .loc[lambda shard_counts: shard_counts > 1]
        .index
    ) == ["hot" * 40]


def test_range_partitions_are_exact_ordered_and_within_size_limit(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "array(if(id % 2 = 0, 7, id * id), id) AS point", "1 + id % 9 AS size"
    )
    partitions = compute_range_partitions(skewed_df, col("point"), col("size"), 100)
    total_size = sum(1 + i % 9 for i in range(20_000))
    assert (
        sum(part.rows for part in partitions),
        sum(part.size for part in partitions),
    ) == (20_000, total_size)
    assert all(
        prev.last < curr.first
        for prev, curr in zip(partitions, partitions[1:], strict=False)
    )
    assert max(part.size for part in partitions) <= OVERFULL_FACTOR * total_size / 100


def test_edge_case_rows_get_slots_and_preserve_columns(spark):
    records = edge_case_documents()
    sharded_df = shard_documents(with_colliding_columns(documents(spark, records)), 5)
    assert collect_sorted(
        sharded_df, "doc_id", "text", "size", "point", "`a.b`"
    ) == sort_null_safe(
        (
            row["doc_id"],
            row["text"],
            len((row["text"] or "").encode()) + 8,
            "theirs",
            "theirs",
        )
        for row in records
    )
    assert_contiguous_slots(sharded_df.select("shard", "slot").toPandas())


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark, out):
    empty_df = shard_documents(documents(spark, []), 3)
    write_shards(empty_df, out)
    assert empty_df.collect() == list(Path(out).rglob("*.parquet")) == []
    with pytest.raises(ValueError, match="number of shards"):
        shard_documents(documents(spark, []), 0)


def test_query_returns_balanced_shards_in_global_sort_order(spark):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir("sf0.01"), "documents")
    }
    sharded_pdf = queries.document_shards(spark, sample_dir("sf0.01")).toPandas()
    assert dict(zip(sharded_pdf.doc_id, sharded_pdf.text_crc32, strict=True)) == {
        doc_id: zlib.crc32(text) for doc_id, text in texts.items()
    }
    assert_contiguous_slots(sharded_pdf)
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24))
    assert sizes.max() - sizes.min() <= sharded_pdf["size"].max()

    hash_seed = xxh64_intdigest(bytes(4), 42)
    expected_order = sorted(
        texts,
        key=lambda doc_id: (signed(xxh64_intdigest(texts[doc_id], hash_seed)), doc_id),
    )
    assert list(sharded_pdf.sort_values(["shard", "slot"]).doc_id) == expected_order
