"""Tests for language identification, evaluated on held-out rows."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from helixrisk.errors import InvalidInputError
from helixrisk.llm import queries
from helixrisk.llm.language import (
    MAX_LANGUAGES,
    FEATURE_HASH_BITS,
    fit_language_model,
    identify_languages,
    fit_spherical_kmeans,
)
from tests.llm import corpus
from tests.llm.corpus import (
    SYLLABLES,
    document,
    documents,
    collect_sorted,
    generate_text,
)
from tests.support import rows, sample_dir, read_table_rows


@pytest.fixture(scope="module")
def training() -> list[dict]:
    records = [
        document(i, generate_text(i, 5 + 4 * i, lang), lang)
        for lang in SYLLABLES
        for i in range(50)
    ]
    return [*records, *corpus.edge_case_documents()]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        corpus.with_colliding_columns(documents(spark, training)), max_examples=40
    )


def test_unseen_texts_of_any_length_are_identified_and_not_rejected(spark, model):
    unseen_docs = [
        document(0, generate_text("new", n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (3, 30, 300, 30_000)
    ]
    predictions_df = identify_languages(
        documents(spark, unseen_docs).drop("lang", "doc_id"), model
    )
    assert set(collect_sorted(predictions_df, "source", "lang_pred", "rejected")) == {
        (lang, lang, False) for lang in SYLLABLES
    }
    assert min(np.bincount(model.owners)) > 1


def reference_slot_counts(text: str | None) -> Counter:
    codes = [
        0,
        *(ord(char.lower()[0]) if char.isalpha() else 0 for char in text or ""),
        0,
    ]
    slot_counts = Counter()
    for prev_code, code, next_code in zip(codes, codes[1:], codes[2:], strict=False):
        hash_state = 0
        for code_point in (code, prev_code, next_code) if code else ():
            hash_state = (
                ((hash_state ^ hash_state >> 15) + code_point) * 0x9E3779B1 % 2**32
            )
            slot_counts[hash_state >> 32 - FEATURE_HASH_BITS] += 1
    return slot_counts


def test_scores_match_reference_tf_idf_cosine_similarity(spark, training, model):
    training_features = [
        slots
        for row in training
        if row["lang"] and (slots := reference_slot_counts(row["text"]))
    ]
    doc_freq = Counter(slot for slots in training_features for slot in slots)
    unseen_docs = [
        document(0, f"{generate_text('new', n_words, lang).title()}, 4 Ölé!")
        for lang in SYLLABLES
        for n_words in (2, 80)
    ]
    for row in rows(identify_languages(documents(spark, unseen_docs), model)):
        counts = reference_slot_counts(row["text"])
        weights = [
            math.sqrt(counts[slot])
            * (math.log((1 + len(training_features)) / (1 + doc_freq[slot])) + 1)
            for slot in counts
        ]
        cosines = [
            math.sumprod(weights, centroid[list(counts)]) / math.hypot(*weights)
            for centroid in model.centroids
        ]
        assert row["lang_pred"] == model.languages[model.owners[np.argmax(cosines)]]
        assert row["score"] == pytest.approx(max(cosines), abs=1e-5)


def test_unknown_language_is_rejected_but_reports_nearest_language(spark, model):
    unknown_texts = [
        "совершенно другой язык и другие буквы " * 5,
        "完全に異なる言語と文字で書かれた文章です",
    ]
    for row in rows(
        identify_languages(
            documents(spark, (document(0, text) for text in unknown_texts)), model
        )
    ):
        assert row["rejected"] and row["lang_pred"] in SYLLABLES


def test_prediction_uses_full_text(spark, model):
    mixed_doc = document(
        0, generate_text("head", 300, "aa") + " " + generate_text("rest", 40_000, "cc")
    )
    assert collect_sorted(
        identify_languages(documents(spark, [mixed_doc]), model), "lang_pred"
    ) == [("cc",)]


def test_edge_cases_are_undetermined_iff_they_have_no_letters(spark, model):
    predictions = rows(
        identify_languages(
            corpus.with_colliding_columns(
                documents(spark, corpus.edge_case_documents())
            ),
            model,
        )
    )
    assert len(predictions) == len(corpus.edge_case_documents())
    for row in predictions:
        assert row["band"] == "theirs" and "REJECTED" not in row
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_model_is_independent_of_row_order_and_partitioning(spark, training, model):
    refitted_model = fit_language_model(
        documents(spark, reversed(training)).coalesce(1), max_examples=40
    )
    assert np.array_equal(refitted_model.centroids, model.centroids) and np.allclose(
        refitted_model.min_cosine, model.min_cosine
    )


def test_spherical_kmeans_finds_dominant_clusters():
    vectors = np.repeat(np.eye(3, dtype=np.float32), [60, 40, 1], axis=0)
    assert sorted(fit_spherical_kmeans(vectors, 4, seed=1).argmax(axis=1)) == [0, 1]


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit_language_model(documents(spark, []))
    predictions_df = identify_languages(
        documents(spark, [document(1, "words"), document(2, "42")]), empty_model
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_high_cardinality_language_column_raises(spark):
    with pytest.raises(InvalidInputError, match="different values"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).select(
                col("id").alias("lang"), lit("a").alias("text")
            )
        )
    with pytest.raises(InvalidInputError, match="more than 2 different values"):
        fit_language_model(
            documents(spark, (document(0, "a", lang) for lang in SYLLABLES)),
            max_languages=2,
        )


def test_language_query_has_high_holdout_accuracy_and_low_rejection_rate(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_dir("sf0.01"), "documents")
    }
    predictions = queries.document_languages(spark, sample_dir("sf0.01")).toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(labels)
        and (held_out.lang_pred == held_out.doc_id.map(labels)).mean() >= 0.98
    )
    assert predictions.rejected.mean() <= 0.01


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    relabeled_dir = corpus.copy_with_modified_holdout(
        data_dir, tmp_path, "documents", "lang", lambda _: "zz"
    )
    original_rows, relabeled_rows = (
        collect_sorted(queries.document_languages(spark, path), "*")
        for path in (data_dir, relabeled_dir)
    )
    assert original_rows == relabeled_rows
