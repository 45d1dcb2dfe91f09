"""Tests for the toxicity classifier, evaluated on held-out rows. The toxic terms are made-up nonsense words."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from helixrisk.llm import queries, toxicity
from helixrisk.llm.text_cnn import (
    EMBEDDING_DIM,
    FILTER_WIDTHS,
    FILTERS_PER_WIDTH,
    TextCnn,
    hash_words,
)
from helixrisk.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm import corpus
from tests.llm.corpus import document, documents, collect_sorted, generate_text
from tests.support import rows, sample_dir, read_table_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Phrase inserted into each text, indexed by doc_id % 4. The last is benign and differs from a toxic one only in word order.
PHRASES = ("Blorft!", "snarg wump", "", "wump snarg")


def made_up(doc_id: int) -> dict:
    lang = "aa" if doc_id % 8 < 4 else "bb"
    return document(
        doc_id,
        f"{generate_text(doc_id, 30, lang)} {PHRASES[doc_id % 4]} {generate_text(-doc_id, doc_id % 9, lang)}",
        lang,
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, int(doc_id % 4 < 2)) for doc_id in range(400)),
        (0, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (1000, 0),
        (2000, 0),
    ]
    docs_df = corpus.with_colliding_columns(
        documents(spark, [*map(made_up, range(400)), *corpus.edge_case_documents()])
    )
    return fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_detects_toxic_unigrams_and_bigrams_in_unseen_texts(spark, model):
    scored_rows = rows(
        score_toxicity(documents(spark, map(made_up, range(400, 600))), model)
    )
    assert len(scored_rows) == 200 and all(
        row["rejected"] == (row["doc_id"] % 4 < 2) for row in scored_rows
    )


def test_detects_toxic_term_at_end_of_long_text(spark, model):
    records = [
        document(doc_id, generate_text("long", 50_000) + suffix)
        for doc_id, suffix in enumerate(("", " blorft"))
    ]
    assert collect_sorted(
        score_toxicity(documents(spark, records), model), "doc_id", "rejected"
    ) == [(0, False), (1, True)]


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = rows(
        score_toxicity(
            corpus.with_colliding_columns(
                documents(spark, corpus.edge_case_documents())
            ),
            model,
        )
    )
    assert len(scored_rows) == len(corpus.edge_case_documents())
    assert all(
        0 <= row["score"] < 0.5 and row["row"] == "theirs" for row in scored_rows
    )
    assert len({(row["text"] or "", row["score"]) for row in scored_rows}) == len(
        {row["text"] or "" for row in scored_rows}
    )
    assert {row["threshold"] for row in scored_rows if row["lang"] is None} == {
        toxicity.DEFAULT_THRESHOLD
    }


def test_calibrates_separating_threshold_per_language(spark):
    common_rows = [
        ("low", 0.05, 0),
        ("low", 0.305, 1),
        ("high", 0.695, 0),
        ("high", 1.0, 1),
        ("fine", 0.1, 0),
    ]
    rare_rows = [("rare", 0.9, 0), (None, 1.0, 0)]
    scored_df = spark.createDataFrame(
        common_rows * 20 + rare_rows, "lang string, score double, toxic int"
    )
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "low": 0.3,
        "high": 0.7,
        "fine": 0.5,
        "rare": 0.5,
    }


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    def raise_class_counts(texts, labels, *_):
        raise StopIteration(np.bincount(labels).tolist())

    monkeypatch.setattr(toxicity, "train_text_cnn", raise_class_counts)
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "'aa' AS lang", "rpad(id, if(id % 2 = 0, 10, 100), 'a') AS text"
    )
    with pytest.raises(StopIteration, match=r"\[15, 4\]"):
        fit_toxicity_model(
            docs_df,
            docs_df.withColumn("toxic", col("doc_id") % 2),
            max_examples=30,
            max_bytes=900,
        )


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, map(made_up, range(3)))
    constant_model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert (
        collect_sorted(score_toxicity(docs_df, constant_model), "score")
        == [(score,)] * 3
    )


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_word_hash_is_independent_of_position():
    first, second, empty = hash_words(
        ["Été, ab ba".encode(), b"x " * 50_000 + "ba1ab--éTÉ".encode(), b""]
    )
    assert (
        first.tolist() == second[:-4:-1].tolist()
        and len(set(first)) == 3
        and not len(empty)
    )


def test_scores_match_reference_convolution(spark, model):
    network, width = model.scorer, max(FILTER_WIDTHS)

    def reference_score(text: str) -> float:
        word_ids = [*hash_words([text.encode()])[0], *[0] * width]
        windows = [
            network.embeddings[word_ids[i : i + width]].ravel()
            for i in range(len(word_ids) - width + 1)
        ]
        filters = zip(network.filters, network.filter_biases, strict=True)
        pooled = [
            max(0, *(math.sumprod(weights, window) + bias for window in windows))
            for weights, bias in filters
        ]
        return 1 / (
            1
            + math.exp(
                -math.sumprod(
                    [*pooled, math.log1p((len(word_ids) - width) / 100), 1],
                    network.output,
                )
            )
        )

    for row in rows(
        score_toxicity(
            documents(spark, [*map(made_up, range(600, 608)), document(0, "")]), model
        )
    ):
        assert row["score"] == pytest.approx(reference_score(row["text"]), rel=1e-4)


def test_thresholds_are_calibrated_on_out_of_fold_scores(spark, monkeypatch):
    def train_memorising_model(texts, *_):
        seen = {text.tobytes() for text in texts}
        return SimpleNamespace(
            output=[0.0],
            probabilities=lambda batch: [text.tobytes() in seen for text in batch],
        )

    monkeypatch.setattr(toxicity, "train_text_cnn", train_memorising_model)
    monkeypatch.setattr(
        toxicity, "calibrate_thresholds", lambda scored_df: scored_df.select("score")
    )
    docs_df = documents(spark, map(made_up, range(40)))
    fitted_model = fit_toxicity_model(
        docs_df, docs_df.withColumn("toxic", col("doc_id") % 2), max_examples=24
    )
    assert collect_sorted(fitted_model.thresholds, "score") == [(0.0,)] * 40


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    num_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    shapes = [
        (20, EMBEDDING_DIM),
        (num_filters, max(FILTER_WIDTHS) * EMBEDDING_DIM),
        num_filters,
        num_filters + 2,
    ]
    network = TextCnn(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = [rng.integers(1, 20, size) for size in (1, 6, 9, 14)]
    labels = np.array([0, 1, 1, 0])
    dense_grads, embedding_ids, embedding_grads = network.gradients(texts, labels)

    def numerical_gradient(weights: np.ndarray, index: object) -> float:
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            weights[index] += step
            losses.append(
                -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()
            )
        return (losses[0] - losses[1]) / 2e-6

    assert numerical_gradient(network.filters, (-1, 11)) == pytest.approx(
        dense_grads[0][-1, 11], abs=1e-6
    )
    assert numerical_gradient(network.filter_biases, 20) == pytest.approx(
        dense_grads[1][20], abs=1e-6
    )
    assert numerical_gradient(network.output, -2) == pytest.approx(
        dense_grads[2][-2], abs=1e-6
    )
    assert numerical_gradient(
        network.embeddings, (embedding_ids[3], 5)
    ) == pytest.approx(embedding_grads[3, 5], abs=1e-6)


def test_query_is_accurate_on_held_out_rows(spark):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(sample_dir("sf0.1"), "labels")
    }
    scored_pdf = queries.toxicity_scores(spark, sample_dir("sf0.1")).toPandas()
    assert (
        scored_pdf.doc_id.is_unique
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    positive_rates = held_out_pdf.groupby(held_out_pdf.doc_id.map(true_labels))[
        ["predicted", "rejected"]
    ].mean()
    assert positive_rates.loc[1].min() >= 0.85 and positive_rates.loc[0].max() <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    flipped_dir = corpus.copy_with_modified_holdout(
        data_dir, tmp_path, "labels", "toxic", lambda toxic: 1 - toxic
    )
    original_rows, flipped_rows = (
        collect_sorted(queries.toxicity_scores(spark, path), "*")
        for path in (data_dir, flipped_dir)
    )
    assert (
        original_rows == flipped_rows and len({row[2] for row in original_rows}) > 100
    )
