"""Test entity lookups, the feature schema, the train/validation split and sampling."""

from collections import Counter

import pytest

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.models.folder import ModelStore
from helixrisk.operators import examples
from helixrisk.operators.features import encode, get_feature_columns, infer_schema
from helixrisk.plans import features
from helixrisk.queries import features as queries
from helixrisk.queries import features_sql
from helixrisk.sources.published import read_report
from helixrisk.sources.tables import Inputs
from tests.support import write_input_tables, sql_rows, collect_tuples


def test_split_is_stratified_and_independent_of_partitioning(
    spark, data_dir, configure
):
    split = collect_tuples(queries.stratified_split(spark, data_dir))
    labelled = sorted(
        (row["example_no"], row["label"])
        for row in sql_rows(data_dir, features_sql.LABELLED_EXAMPLES)
    )
    assert [row[:2] for row in split] == labelled
    class_counts = Counter(row[1] for row in split)
    validation_counts = Counter(row[1] for row in split if row[2] == "validation")
    assert all(
        abs(validation_counts[label] - 0.2 * class_counts[label]) < 1
        for label in (0, 1)
    )
    assert (
        {row[2] for row in split[:40]}
        == {row[2] for row in split[-40:]}
        == {"train", "validation"}
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reordered_df = spark.createDataFrame(
        labelled[::-1], "example_no bigint, label int"
    ).repartition(5)
    assert collect_tuples(examples.stratified_split(reordered_df)) == split


@pytest.mark.parametrize("inline_limit", [1, 256])
def test_new_data_is_encoded_with_saved_schema(spark, out, monkeypatch, inline_limit):
    monkeypatch.setattr(
        "helixrisk.operators.features.MAX_INLINE_CATEGORIES", inline_limit
    )
    train_df = spark.createDataFrame(
        [(2, "1", "b", "7"), (1, "2.5", "a", "8"), (3, "3", "", "9")],
        "example_no long, size string, `kind.x` string, gone string",
    )
    new_df = spark.createDataFrame(
        [(1, "x", " b "), (2, "4", "new"), (3, None, "NA")], train_df.schema[:3]
    )
    store = ModelStore(spark, out)
    with pytest.raises(MissingInputError, match="feature_schema"):
        store.load_schema()
    store.save_schema(infer_schema(train_df))
    encoded_df = encode(new_df, store.load_schema(lambda: infer_schema(new_df)))
    assert collect_tuples(encoded_df, "example_no", "features", "n_unseen") == [
        (1, [0, 2, 0], 0),
        (2, [4, 0, 0], 1),
        (3, [0, 0, 0], 0),
    ]


def test_feature_columns_exclude_labels_identifiers_and_outcomes(spark):
    columns = "example_no a gene drug_name row_id Y_other target b skipped".split()
    df = spark.createDataFrame([], ", ".join(f"{name} string" for name in columns))
    assert get_feature_columns(df, ["skipped"]) == ["a", "b"]
    assert get_feature_columns(df, with_row_id=True) == ["a", "row_id", "b", "skipped"]
    assert examples.find_label_column(df) == "target"
    with pytest.raises(InvalidInputError, match="no label column"):
        examples.find_label_column(df.drop("target"))


def test_extend_lookup_is_idempotent(spark, tmp_path, out):
    with pytest.raises(MissingInputError, match="entity_lookup"):
        ModelStore(spark, out).load_lookup()
    features.build_lookup(
        Inputs(
            spark,
            write_input_tables(
                tmp_path, evidence=[{"evidence_no": 1, "gene": "M", "drug_name": "x"}]
            ),
        ),
        out,
    )
    new_evidence = [
        {"evidence_no": i, "gene": gene, "drug_name": "x"}
        for i, gene in enumerate(["a", "B"], 2)
    ]
    inputs = Inputs(spark, write_input_tables(tmp_path, evidence=new_evidence))
    expected = [
        ("drug", "x", 0, False),
        ("gene", "B", 1, True),
        ("gene", "M", 0, False),
        ("gene", "a", 2, True),
    ]
    assert collect_tuples(features.extend_lookup(inputs, out)) == expected
    assert collect_tuples(features.extend_lookup(inputs, out)) == [
        (*row[:3], False) for row in expected
    ]


@pytest.mark.parametrize(("size", "taken", "fell_back"), [(3, 6, True), (5, 5, False)])
def test_single_class_sample_falls_back_to_all_rows(
    spark, tmp_path, out, size, taken, fell_back
):
    rows = [
        {"example_no": i, "gene_enc": "0", "drug_enc": "0", "label": str(int(i > 3))}
        for i in range(6)
    ]
    evidence = [
        {"evidence_no": i, "gene": gene, "drug_name": "x"}
        for i, gene in enumerate("AAB")
    ]
    features.cut_sample(
        Inputs(
            spark, write_input_tables(tmp_path, ml_examples=rows, evidence=evidence)
        ),
        out,
        size,
    )
    sample = Inputs(spark, out)
    assert collect_tuples(sample.read("ml_examples"), "example_no", "gene") == [
        (i, "A") for i in range(taken)
    ]
    assert collect_tuples(sample.read("evidence"), "evidence_no") == [(0,), (1,)]
    assert (
        read_report(spark, f"{out}/reports/sample")["fell_back_to_all_rows"]
        is fell_back
    )
