"""Language identification by nearest centroid over TF-IDF vectors of character n-grams.

Each letter yields three n-grams: the letter alone, with the preceding character, and with both neighbours. These are
hashed into a fixed number of features, so model size is independent of the corpus. Each language has several centroids,
because its prose, lists and tables form separate clusters. Short texts are far from every centroid by chance alone, so
the rejection threshold is learnt per language and text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    inline,
    lit,
    xxhash64,
)

from helixrisk.errors import InvalidInputError
from helixrisk.llm.rows import with_struct_fields
from helixrisk.llm.texts import iter_letter_blocks, text_bytes
from helixrisk.llm.workers import cache_per_worker
from helixrisk.operators.ranking import top_n_per_key

UNDETERMINED_LANGUAGE = "und"
FEATURE_HASH_BITS = 13
NUM_FEATURES = 1 << FEATURE_HASH_BITS
# Limits the size of the model, which is collected and broadcast at 32 kB per centroid.
MAX_LANGUAGES = 1000
# A text's length band is the bit length of its letter count.
NUM_LENGTH_BANDS = 33

_TEXTS_PER_BATCH = 32
_KMEANS_ITERATIONS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _ngram_counts(texts: Sequence[bytes]) -> np.ndarray:
    counts = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for rows, offsets, codes in iter_letter_blocks(texts):
        letter_positions = np.flatnonzero(codes != 0)
        bounds = np.searchsorted(letter_positions, offsets).tolist()
        hashes = np.empty((3, len(letter_positions)), np.uint32)
        state = np.zeros(len(letter_positions), np.uint32)
        for order, shift in enumerate((0, -1, 1)):
            state = (
                (state ^ state >> 15) + codes.take(letter_positions + shift)
            ) * _HASH_MULTIPLIER
            hashes[order] = state >> (32 - FEATURE_HASH_BITS)
        for row, start, end in zip(rows, bounds, bounds[1:], strict=False):
            counts[row] += np.bincount(
                hashes[:, start:end].ravel(), minlength=NUM_FEATURES
            )
    return counts


def _iter_ngram_count_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over the n-gram counts of ``texts`` in small batches, with one matrix row per text."""
    return map(_ngram_counts, batched(texts.to_pylist(), _TEXTS_PER_BATCH))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1e-30)[:, None]


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def fit_spherical_kmeans(vectors: np.ndarray, clusters: int, seed: int) -> np.ndarray:
    """Fit up to ``clusters`` unit centroids to unit vectors, using k-means with cosine similarity.

    Clusters under a tenth of the average size are dropped, so a few mislabelled texts cannot get their own centroid.
    """
    initial_indices = np.random.default_rng(seed).choice(
        len(vectors), min(clusters, len(vectors)), replace=False
    )
    centroids = vectors[initial_indices]
    for _ in range(_KMEANS_ITERATIONS):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        membership = membership[membership.sum(axis=1) * 10 * clusters >= len(vectors)]
        centroids = _l2_normalize(membership.astype(np.float32) @ vectors)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    ``centroids`` are unit vectors, ``owners`` maps each centroid to its index in ``languages``, and ``min_cosine``
    holds the lowest accepted cosine similarity per language and length band.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    min_cosine: np.ndarray

    def _judge(self, counts: np.ndarray) -> pa.StructArray:
        band = np.frexp(counts.sum(axis=1) / 3)[1]
        lang_index = np.full(len(counts), len(self.languages))
        cosine = np.zeros(len(counts))
        rejected = band == 0
        if self.languages:
            # Compute a separate dot product per pair, so a score does not depend on the other texts in its batch.
            cosines = np.vecdot(_tf_idf(counts, self.idf)[:, None], self.centroids)
            nearest = self.owners[cosines.argmax(axis=1)]
            cosine = np.minimum(cosines.max(axis=1), 1).astype(np.float64)
            lang_index = np.where(band > 0, nearest, lang_index)
            rejected |= cosine < self.min_cosine[nearest, band]
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(lang_index)
        return pa.StructArray.from_arrays(
            [labels, cosine, rejected, band], ["lang_pred", "score", "rejected", "band"]
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score``, ``rejected`` and length ``band`` for each binary text."""
        return pa.concat_arrays(
            [self._judge(counts) for counts in _iter_ngram_count_batches(texts)]
        )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    get_model = cache_per_worker(docs.sparkSession, lambda: model)

    @arrow_udf("lang_pred string, score double, rejected boolean, band int")
    def predict(texts: pa.Array) -> pa.Array:
        return get_model().judge(texts)

    return predict(text_bytes(docs))


def _inverse_document_frequencies(training_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_batches = (
            counts
            for batch in batches
            for counts in _iter_ngram_count_batches(batch[0])
        )
        doc_counts = sum(
            ((counts > 0).sum(axis=0) for counts in count_batches),
            np.zeros(NUM_FEATURES, np.int64),
        )
        if doc_counts.any():
            yield pa.record_batch(
                [np.arange(NUM_FEATURES), doc_counts], ["slot", "holders"]
            )

    partial_counts = training_df.select(
        text_bytes(training_df).alias("text")
    ).mapInArrow(count_doc_frequencies, "slot bigint, holders bigint")
    feature_indices, doc_counts = (
        partial_counts.groupBy("slot").sum("holders").toArrow().columns
    )
    doc_frequencies = np.bincount(
        feature_indices.to_numpy(), doc_counts.to_numpy(), NUM_FEATURES
    )
    return (np.log((1 + num_docs) / (1 + doc_frequencies)) + 1).astype(np.float32)


def _fit_language_centroids(
    sample: DataFrame, idf: np.ndarray, clusters: int, seed: int
) -> dict[str, np.ndarray]:
    """Fit the centroids of each language in a single task, using that language's bounded sample."""

    @arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = (
            vector
            for counts in _iter_ngram_count_batches(texts)
            for vector in _tf_idf(counts, idf)
        )
        return pa.array([vector.tobytes() for vector in vectors], pa.binary())

    def fit_centroids(examples: pa.Table) -> pa.Table:
        buffer = b"".join(examples.sort_by("rank")["vector"].to_pylist())
        centroids = fit_spherical_kmeans(
            np.frombuffer(buffer, np.float32).reshape(-1, NUM_FEATURES), clusters, seed
        )
        return pa.table(
            {"lang": examples["lang"][:1], "centroids": [centroids.tobytes()]}
        )

    vectors_df = sample.select(
        "lang", "rank", vectorize(text_bytes(sample)).alias("vector")
    )
    rows = (
        vectors_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    return {
        lang: np.frombuffer(centroids, np.float32).reshape(-1, NUM_FEATURES)
        for lang, centroids in sorted(rows)
    }


def _compute_mean_cosines(training_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean cosine similarity per language and length band over all training rows.

    Empty bands are interpolated. Below the shortest observed band, the cosine scales with the square root of length.
    """
    predictions = training_df.select(
        inline(array(_predict_language(training_df, model)))
    ).filter("band > 0")
    mean_rows = sorted(
        predictions.groupBy("lang_pred", "band").agg(F.round(avg("score"), 6)).collect()
    )
    mean_cosines = np.zeros((len(model.languages), NUM_LENGTH_BANDS))
    bands = np.arange(NUM_LENGTH_BANDS)
    for i, language in enumerate(model.languages):
        if band_means := [
            (band, mean) for lang_pred, band, mean in mean_rows if lang_pred == language
        ]:
            seen_bands, cosines = zip(*band_means, strict=True)
            mean_cosines[i] = np.interp(bands, seen_bands, cosines) * 2.0 ** (
                np.minimum(bands - seen_bands[0], 0) / 2
            )
    return mean_cosines


def fit_language_model(
    docs: DataFrame,
    clusters: int = 4,
    max_examples: int = 1000,
    min_cosine_share: float = 0.5,
    seed: int = 42,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and a ``text`` containing a letter; duplicate rows count each time.

    Each language's ``clusters`` centroids are fitted on at most ``max_examples`` of its texts, sampled by text hash.
    Document frequencies and rejection thresholds use all rows: a text is rejected if its cosine similarity is below
    ``min_cosine_share`` times the mean for its language and length. With no usable rows, the model has no languages.
    More than ``max_languages`` languages raises :class:`InvalidInputError`, because the model is broadcast.
    """
    training_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string").alias("lang"),
        "text",
        xxhash64(lit(seed), "text").alias("draw"),
    )
    lang_stats = training_df.groupBy("lang").agg(
        count("*").alias("rows"),
        count_distinct("draw").alias("texts"),
        F.min("draw").alias("lowest"),
    )
    lang_stats = lang_stats.limit(max_languages + 1).toArrow()
    if len(lang_stats) > max_languages:
        raise InvalidInputError(
            f"The column lang holds more than {max_languages} different values; see max_languages."
        )
    if not len(lang_stats):
        return LanguageModel((), *[np.empty(0)] * 4)

    idf = _inverse_document_frequencies(
        training_df, sum(lang_stats["rows"].to_pylist())
    )
    candidates = training_df.join(
        broadcast(docs.sparkSession.createDataFrame(lang_stats)), "lang"
    ).filter(f"draw = lowest OR (draw / pow(2, 64) + 0.5) * texts < {max_examples}")
    sample = top_n_per_key(
        candidates.dropDuplicates(["lang", "draw"]), ["lang"], ["draw"], max_examples
    )
    centroids = _fit_language_centroids(sample, idf, clusters, seed)
    lang_indices = np.repeat(
        np.arange(len(centroids)), [len(matrix) for matrix in centroids.values()]
    )
    zero_thresholds = np.zeros((len(centroids), NUM_LENGTH_BANDS))
    model = LanguageModel(
        tuple(centroids),
        idf,
        np.concatenate(list(centroids.values())),
        lang_indices,
        zero_thresholds,
    )
    return replace(
        model, min_cosine=min_cosine_share * _compute_mean_cosines(training_df, model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the nearest centroid's language), ``score`` (the cosine similarity to it) and ``rejected``.

    Predictions use only the full ``text``, and ties go to the language that sorts first. A text too far from every
    centroid is rejected but still gets the nearest language. A text that is null or has no letters is labelled ``und``
    with score 0 and is rejected. A model without languages labels everything ``und`` and rejects only those texts. Rows
    are scored independently without a shuffle, so duplicate rows and other columns pass through, and empty input gives
    empty output. Output columns overwrite existing columns of the same name.
    """
    return with_struct_fields(docs, _predict_language(docs, model).dropFields("band"))
