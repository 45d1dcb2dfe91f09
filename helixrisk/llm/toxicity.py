"""CNN-based toxicity scoring with a per-language rejection threshold.

The network is trained on a bounded sample of the labelled documents. Everything else runs on Spark over all rows:
thresholds are calibrated on the scores of all labelled documents, and scoring is a map with no shuffle. The network is
overconfident on its own training texts, so calibration uses out-of-fold scores for those.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    ifnull,
    lit,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from helixrisk.llm.rows import nest_row, unnest_row, with_struct_fields
from helixrisk.llm.text_cnn import TextCnn, hash_words, train_text_cnn
from helixrisk.llm.texts import text_bytes
from helixrisk.llm.workers import cache_per_worker
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import first_per_key
from helixrisk.staging import staged, run_concurrently

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Penalty, in errors per unit of distance from the default threshold. Regularizes thresholds for rare languages.
ERRORS_PER_THRESHOLD_MOVE = 10
CALIBRATION_FOLDS = 3
MAX_BROADCAST_LABELS = 2_000_000

_OUT_OF_FOLD = "draw bigint, out_of_fold double"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network (or a constant score if a class had no examples) and a ``threshold`` per ``lang``."""

    scorer: TextCnn | float
    thresholds: DataFrame


def _score(docs: DataFrame, column: str, scorer: TextCnn | float) -> Column:
    if isinstance(scorer, float):
        return lit(scorer)
    get_scorer = cache_per_worker(docs.sparkSession, lambda: scorer)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(get_scorer().probabilities(hash_words(texts.to_pylist())))

    return predict_toxicity(text_bytes(docs, column))


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    toxic = col("toxic").cast("int")
    doc_labels = staged(
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    can_broadcast = doc_labels.count() <= MAX_BROADCAST_LABELS
    return docs.select("doc_id", "lang", "text").join(
        broadcast(doc_labels) if can_broadcast else doc_labels, "doc_id"
    )


def _select_sample_keys(
    sizes: DataFrame, class_counts: dict[int, int], max_examples: int, max_bytes: int
) -> dict[int, list[int]]:
    """Return the lowest ``draw`` hashes per class within both limits, collecting only about twice ``max_examples``."""
    class_count = when(col("toxic") == 1, class_counts.get(1, 0)).otherwise(
        class_counts.get(0, 0)
    )
    candidates = sizes.filter(
        (col("draw") / 2.0**64 + 0.5) * class_count < 2 * max_examples + 100
    )
    sample_keys, bytes_used = {}, Counter()
    for toxic, key, size in sorted(candidates.collect()):
        if (
            len(sample_keys.get(toxic, ())) < max_examples
            and bytes_used[toxic] + size <= max_bytes
        ):
            sample_keys.setdefault(toxic, []).append(key)
            bytes_used[toxic] += size
    return sample_keys


def _slots(examples: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(words, np.int32) for words in examples["words"].to_pylist()]


def _fit_scorer(
    labelled_docs: DataFrame, max_examples: int, max_bytes: int, epochs: int, seed: int
) -> tuple[TextCnn | float, DataFrame]:
    """Train the scorer and return it with the ``out_of_fold`` score of each training text, keyed by ``draw``."""
    sizes = staged(
        labelled_docs.groupBy("toxic", "draw").agg(
            zeroifnull(F.max(octet_length("text"))).alias("size")
        )
    )
    class_counts = dict(sizes.groupBy("toxic").count().collect())
    sample_keys = _select_sample_keys(
        sizes, class_counts, max_examples // 2, max_bytes // 2
    )
    if len(sample_keys) < 2:
        return float(1 in sample_keys), labelled_docs.sparkSession.createDataFrame(
            [], _OUT_OF_FOLD
        )

    @arrow_udf("binary")
    def encode_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [word_ids.tobytes() for word_ids in hash_words(texts.to_pylist())],
            pa.binary(),
        )

    def fit(examples: pa.Table) -> TextCnn:
        sorted_examples = examples.sort_by("draw")
        network = train_text_cnn(
            _slots(sorted_examples), sorted_examples["toxic"].to_numpy(), epochs, seed
        )
        # The classes were sampled at different rates, so correct the bias to restore the prior odds of the labelled data.
        network.output[-1] += math.log(
            class_counts[1] / len(sample_keys[1])
        ) - math.log(class_counts[0] / len(sample_keys[0]))
        return network

    def score_fold(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by(
            [("toxic", "ascending"), ("draw", "ascending")]
        )
        in_fold = (
            np.arange(len(sorted_examples)) % CALIBRATION_FOLDS
            == sorted_examples["fold"][0].as_py()
        )
        holdout = sorted_examples.filter(in_fold)
        scores = (
            fit(sorted_examples.filter(~in_fold)).probabilities(_slots(holdout))
            if len(holdout)
            else []
        )
        return pa.table(
            {"draw": holdout["draw"], "out_of_fold": np.array(scores, float)}
        )

    keys_df = broadcast(
        labelled_docs.sparkSession.createDataFrame(
            pa.table({"draw": sample_keys[0] + sample_keys[1]})
        )
    )
    sample = labelled_docs.join(keys_df, "draw").dropDuplicates(["draw", "toxic"])
    examples = staged(
        sample.select("draw", "toxic", encode_words(text_bytes(sample)).alias("words"))
    )
    folds = examples.withColumn("fold", explode(lit(list(range(CALIBRATION_FOLDS)))))
    oof_scores = (
        folds.repartitionById(CALIBRATION_FOLDS, "fold")
        .groupBy("fold")
        .applyInArrow(score_fold, _OUT_OF_FOLD)
    )
    return tuple(
        run_concurrently(
            labelled_docs.sparkSession,
            lambda: fit(examples.toArrow()),
            lambda: staged(oof_scores),
        )
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``score`` threshold per ``lang`` that minimizes penalized errors on ``toxic``; ties pick the lowest."""
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.filter("lang IS NOT NULL").groupBy("lang", "toxic", score_bin).count()
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    errors = candidates.groupBy(
        "lang", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(expr("sum(if((step >= cut) != (toxic = 1), count, 0)) AS errors"))
    cost = col("errors") + ERRORS_PER_THRESHOLD_MOVE * F.abs(
        col("threshold") - DEFAULT_THRESHOLD
    )
    return first_per_key(errors, ["lang"], [cost, "threshold"]).select(
        "lang", "threshold"
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    max_bytes: int = 96 << 20,
    epochs: int = 2,
    seed: int = 42,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1. Conflicting labels resolve to toxic.

    The training set holds at most ``max_examples`` distinct, untruncated texts totalling at most ``max_bytes``, sampled
    by text hash. Each class gets half of both limits. If one class has no examples, every text is scored as the other
    class, or as 0 if there are no labels. ``lang`` is only used to group thresholds and is not a model feature.
    """
    labelled_docs = _join_labels(docs, labels).withColumn(
        "draw", xxhash64(lit(seed), "toxic", "text")
    )
    scorer, oof_scores = _fit_scorer(
        labelled_docs, max_examples, max_bytes, epochs, seed
    )
    unbiased_score = ifnull("out_of_fold", _score(labelled_docs, "text", scorer))
    scored = labelled_docs.join(broadcast(oof_scores), "draw", "left").withColumn(
        "score", unbiased_score
    )
    return ToxicityModel(scorer, staged(calibrate_thresholds(scored)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, based only on the full ``text``), the ``threshold`` for ``lang``, and ``rejected``.

    Scores at or above the threshold are rejected. Null text is scored as an empty string, and a null or unlabelled
    language uses :data:`DEFAULT_THRESHOLD`. Duplicate rows and other columns are preserved, and empty input gives empty
    output. Output columns overwrite existing columns of the same name.
    """
    nested = nest_row(docs, lang=col("lang"))
    scored = with_struct_fields(
        nested, struct(_score(nested, "row.text", model.scorer).alias("score"))
    )
    score = col("score")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    with_thresholds = skew_safe_join(scored, model.thresholds, ["lang"], "left")
    return unnest_row(
        with_thresholds, score=score, threshold=threshold, rejected=score >= threshold
    )
