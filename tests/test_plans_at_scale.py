"""Tests for physical plan properties that small results cannot show: pruning, pre-shuffle reduction and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from helixrisk.operators.bounded_search import assign_blocks
from helixrisk.operators.cohort import (
    find_frequent_variant_candidates,
    find_frequent_variants,
)
from helixrisk.operators.examples import decode_examples
from helixrisk.operators.findings import TokenSieve
from helixrisk.operators.joins import join_stream, skew_safe_join
from helixrisk.operators.payload import merge_with_evidence
from helixrisk.operators.relevance import RecordIndex
from helixrisk.operators.signals import extract_line_tokens
from helixrisk.plans import prepared
from tests.support import collect_tuples


def plan(df: DataFrame, run: bool = False) -> str:
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def like_a_large_job(configure) -> None:
    """Disable auto-broadcast and forced skew-join optimisation, and lower the skew threshold to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.fixture
def skewed(spark, like_a_large_job) -> DataFrame:
    """Return a skewed DataFrame in which every third row has key 0."""
    return spark.range(0, 30_000, 1, 6).withColumn(
        "key", expr("string(if(id % 3 = 0, 0, id % 1000))")
    )


def test_payload_shuffles_each_input_once_after_partial_group_limit(
    inputs, like_a_large_job
):
    payload_plan = plan(prepared.payload(inputs))
    assert (
        payload_plan.count("Exchange ")
        == len(re.findall(r"WindowGroupLimit .*Partial", payload_plan))
        == 2
    )


def test_unused_evidence_columns_are_pruned(inputs, like_a_large_job):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (\S+)",
            plan(prepared.payload(inputs).select("row_id", "alleles")),
        )
    )
    assert (
        "alleles" in read_schemas
        and "notes" not in read_schemas
        and "true_label" not in read_schemas
    )


def test_vcf_lines_are_split_once_without_shuffle(inputs):
    tokens_plan = plan(extract_line_tokens(inputs.read("vcf_lines")))
    assert (tokens_plan.count("split("), tokens_plan.count("Exchange")) == (1, 0)


def test_skew_join_applies_between_aggregate_and_distinct(skewed):
    joined_df = skew_safe_join(
        skewed, skewed.groupBy("key").count(), ["key"]
    ).distinct()
    assert "skew=true" in plan(joined_df, run=True)
    assert joined_df.count() == skewed.count()


def test_decode_examples_uses_skew_join_for_hot_gene_code(spark, skewed):
    lookup_df = spark.range(1000).selectExpr(
        "'gene' AS kind", "string(id) AS name", "id AS code"
    )
    examples_df = skewed.selectExpr(
        "id AS example_no", "key AS gene_enc", "'x' AS drug_name"
    )
    assert "skew=true" in plan(decode_examples(examples_df, lookup_df), run=True)


@pytest.mark.parametrize(("size", "most"), [(1 << 22, 110), (16, 1_500), (1, 30_000)])
def test_token_filter_prunes_before_shuffle_without_false_negatives(
    spark, like_a_large_job, size, most
):
    tokens_df = spark.range(30_000).selectExpr(
        "id % 3 AS upload_id", "'variant' AS kind", "concat('RS', id) AS token"
    )
    curated_df = tokens_df.filter("length(token) <= 4")
    filtered_df = TokenSieve.of(curated_df, size).sift(tokens_df)
    assert sorted(
        re.findall(r"Exchange hashpartitioning\(([a-z_]+)", plan(filtered_df))
    ) == ["upload_id", "word"]
    assert "BroadcastHashJoin" in plan(filtered_df)
    assert (
        set(collect_tuples(curated_df)) <= set(collect_tuples(filtered_df))
        and filtered_df.count() <= most
    )


def test_outer_merge_uses_skew_join_for_hot_pair(skewed):
    pairs_df = skewed.selectExpr(
        "id", "key AS row_id", "key AS gene", "key AS drug_name"
    )
    merged_df = merge_with_evidence(
        pairs_df, pairs_df.withColumnRenamed("id", "evidence_no"), "outer"
    )
    assert "skew=true" in plan(merged_df, run=True)


@pytest.mark.parametrize(
    ("limit", "operator"), [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_stream_join_broadcasts_only_small_tables(spark, skewed, out, limit, operator):
    spark.createDataFrame(
        [("0", "a"), ("0", "b"), ("7", "c")], "key string, value string"
    ).write.parquet(out)
    static_df = spark.read.parquet(out)
    joined_df = join_stream(skewed, static_df, ["key"], limit)
    assert operator in plan(joined_df)
    assert collect_tuples(joined_df) == collect_tuples(skewed.join(static_df, "key"))


def test_candidates_are_pruned_for_long_messages_and_hot_pmids(spark, like_a_large_job):
    payload_df = spark.range(0, 9_000, 1, 6).selectExpr(
        "string(id) AS row_id",
        "id AS prediction_no",
        "id / 9000 AS weighted_prob",
        "int(id % 2) AS weighted_pred",
        "format_string('g%04dx', id % 3000) AS gene",
        "format_string('d%04dx', id DIV 3) AS drug_name",
        *(
            f"'' AS {name}"
            for name in ("phenotype_category", "phenotype_dominant", "significance")
        ),
    )
    citations_df = payload_df.filter("prediction_no % 3 = 0").selectExpr(
        "row_id", "explode(array('11111', '22222')) AS pmid"
    )
    messages = [" ".join(f"g{i:04d}x d{i:04d}x" for i in range(30)), "11111 or 22222"]
    questions_df = spark.createDataFrame(
        enumerate(messages), "question_id long, message string"
    ).selectExpr("*", "'stored' AS route", "'all' AS scope", "9000 AS n_records")
    candidates_df = RecordIndex.build(payload_df, citations_df).candidates(
        questions_df, payload_df.selectExpr("'all' AS scope", "row_id")
    )

    physical_plan = plan(candidates_df)
    for key in ("question_id", "row_id"):
        assert re.search(
            rf"Join\S* \[_tag#\d+L, {key}#", physical_plan
        ) and not re.search(rf"Join\S* \[{key}#", physical_plan)
    retrieved = [
        {
            prediction_no
            for (prediction_no,) in collect_tuples(
                candidates_df.filter(f"question_id = {i}"), "prediction_no"
            )
        }
        for i in (0, 1)
    ]
    mentioned = {i for i in range(9_000) if i % 3000 < 30 or i // 3 < 30}
    assert {28, 29} <= retrieved[0] < mentioned
    assert {8994, 8997} <= retrieved[1] and len(retrieved[1]) < 100


def test_hot_term_posting_list_is_sorted_across_partitions(skewed, many_partitions):
    postings_df = skewed.selectExpr(
        "'all' AS scope",
        "'pmid' AS field",
        "key AS term",
        "1 AS weighted_pred",
        "id AS prediction_no",
        "0.5D AS prior",
    )
    hot_term_df = (
        assign_blocks(postings_df)
        .withColumn("task", spark_partition_id())
        .filter("term = '0'")
    )
    assert hot_term_df.select("task").distinct().count() > 2
    assert collect_tuples(hot_term_df.filter("block = 3"), "prediction_no") == [
        (6,),
        (9,),
        (12,),
        (15,),
    ]


def test_rare_variants_are_pruned_before_shuffle_on_rs_id(spark):
    rs_id_expr = "if(id % 10000 < 3, id % 10000, 100 + id)"
    lines_df = spark.range(200_000).selectExpr(
        "id DIV 10000 AS upload_id",
        "id AS line_no",
        rf"concat('1\t5\trs', {rs_id_expr}, '\tA\tC\t.\t.\t.') AS line",
    )
    candidates_df = find_frequent_variant_candidates(
        lines_df, min_files=4, mentions=200_000
    )
    assert "rs_id" not in " ".join(
        re.findall(r"Exchange hashpartitioning\((\w+)", plan(candidates_df))
    )
    assert candidates_df.count() < 100
    assert collect_tuples(find_frequent_variants(lines_df, min_share=0.2)) == [
        (f"RS{i}", 20, 20) for i in range(3)
    ]
