"""Detect benchmark contamination in a corpus with a Wu-Manber search for every word n-gram of the benchmark items.

Texts are normalized to lower-cased, space-delimited words, so a word sequence can be matched as a plain byte string.
The search is map-only and never shuffles the documents. A benchmark too large to broadcast is searched in parts, and
only the matches from the earlier parts are joined back.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    unhex,
    zeroifnull,
)

from helixrisk.llm.rows import (
    nest_row,
    passthrough_columns,
    unnest_row,
    with_struct_fields,
)
from helixrisk.llm.texts import text_bytes
from helixrisk.llm.workers import cache_per_worker
from helixrisk.llm.wu_manber import WuManber
from helixrisk.operators.frames import coalesce_zero
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import with_running_totals
from helixrisk.staging import staged

WINDOW_WORDS = 10
# Limits how much benchmark text is collected and broadcast at once. A worker needs about 30 times this much memory.
MAX_PART_BYTES = 8 << 20

_SPACE, _TEXT_END = b" \n"
_WORD_CHAR_BYTES = (digits + ascii_lowercase).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_CHAR_BYTES else _SPACE for byte in bytes(range(256)).lower()
)
_MATCH_SCHEMA = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, item_ids: array<string>>"


class _TokenizedTexts:
    """Normalized texts concatenated as `` word word \\n word \\n ``.

    Token n, either a word or an end-of-text marker, starts right after offset ``spaces[n]``.
    """

    def __init__(self, texts: Iterable[bytes]):
        data = np.frombuffer(
            b" "
            + b"".join(
                text.translate(_NORMALIZATION_TABLE) + b" \n " for text in texts
            ),
            np.uint8,
        )
        data = data[np.append(True, (data[1:] != _SPACE) | (data[:-1] != _SPACE))]
        self.content = data.tobytes()
        self.spaces = np.flatnonzero(data == _SPACE)
        self.firsts = np.append(
            0, np.searchsorted(self.spaces, np.flatnonzero(data == _TEXT_END))
        )
        self.n_words = np.diff(self.firsts) - 1


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[n], starts[n] + sizes[n])`` for all n."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)


def _group_by_row(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


class _BenchmarkIndex:
    """A searchable inverted index from each distinct n-gram to the benchmark items that contain it."""

    def __init__(self, items: pa.Table, window: int):
        tokenized = _TokenizedTexts(items["text"].to_pylist())
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode("encode")
        ngram_sizes = np.minimum(tokenized.n_words, window)
        n_ngrams = np.where(ngram_sizes > 0, tokenized.n_words - ngram_sizes + 1, 0)
        ngram_starts = _concat_ranges(tokenized.firsts[:-1], n_ngrams)
        byte_ranges = zip(
            tokenized.spaces[ngram_starts],
            tokenized.spaces[ngram_starts + np.repeat(ngram_sizes, n_ngrams)] + 1,
            strict=True,
        )
        ngrams = (tokenized.content[start:end] for start, end in byte_ranges)
        encoded_ngrams = pa.array(
            ngrams, pa.large_binary(), size=len(ngram_starts)
        ).dictionary_encode()

        pattern_ids, self._owners = _distinct_pairs(
            encoded_ngrams.indices.to_numpy(), np.repeat(encoded_ids.indices, n_ngrams)
        )
        self._first_owner = np.searchsorted(
            pattern_ids, np.arange(len(encoded_ngrams.dictionary) + 1)
        )
        self._item_ids = encoded_ids.dictionary
        self._searcher = WuManber(encoded_ngrams.dictionary)

    def _items(
        self, rows: np.ndarray, pattern_ids: np.ndarray, n_rows: int
    ) -> pa.Array:
        rows, pattern_ids = _distinct_pairs(rows, pattern_ids)
        n_postings = self._first_owner[pattern_ids + 1] - self._first_owner[pattern_ids]
        postings = self._owners[
            _concat_ranges(self._first_owner[pattern_ids], n_postings)
        ]
        rows, item_indices = _distinct_pairs(np.repeat(rows, n_postings), postings)
        return _group_by_row(rows, self._item_ids.take(item_indices), n_rows)

    def search(self, texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        """Return each text's word count, matched word spans merged with ``previous_spans``, and matched item ids."""
        tokenized = _TokenizedTexts(texts.to_pylist())
        match_offsets, pattern_ids = self._searcher.occurrences(tokenized.content)
        starts, ends = np.searchsorted(
            tokenized.spaces,
            [match_offsets, match_offsets + self._searcher.lengths[pattern_ids] - 1],
        )
        item_ids = self._items(
            np.searchsorted(tokenized.firsts, starts, "right") - 1,
            pattern_ids,
            len(texts),
        )

        word_offsets = tokenized.firsts[
            previous_spans.value_parent_indices().to_numpy()
        ]
        previous_starts, previous_ends = (
            bounds.to_numpy() + word_offsets
            for bounds in previous_spans.flatten().flatten()
        )
        starts, ends = _merge_intervals(
            np.append(starts, previous_starts), np.append(ends, previous_ends)
        )
        rows = np.searchsorted(tokenized.firsts, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - tokenized.firsts[rows], ends - tokenized.firsts[rows]],
            ["start", "end"],
        )
        fields = {
            "n_words": tokenized.n_words,
            "spans": _group_by_row(rows, spans, len(texts)),
            "item_ids": item_ids,
        }
        return pa.record_batch(fields).to_struct_array()


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into as few parts as possible, each exceeding ``max_bytes`` by at most one item."""
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "binary(text) AS text"
    ).filter("length(text) > 0")
    item_bytes = (length("text") + zeroifnull(octet_length("item_id"))).cast("bigint")
    (total_bytes,) = items_df.select(zeroifnull(F.sum(item_bytes))).first()
    if total_bytes <= max_bytes:
        return [items_df]
    cumulative_df = staged(
        with_running_totals(
            items_df.distinct(), [], items_df.columns, {"filled": item_bytes}
        )
    )
    parts_df = cumulative_df.selectExpr(
        "item_id", "text", f"(filled - 1) DIV {max_bytes} AS part"
    )
    return [
        parts_df.filter(col("part") == part)
        for (part,) in parts_df.select("part").distinct().collect()
    ]


def _search_benchmark_part(
    rows: DataFrame,
    text_col: str,
    previous_spans: Column,
    items_df: DataFrame,
    window: int,
) -> DataFrame:
    """Search ``rows`` for one part of the benchmark, adding ``n_words``, ``spans`` and ``item_ids``."""
    items_table = items_df.toArrow()
    get_index = cache_per_worker(
        rows.sparkSession, lambda: _BenchmarkIndex(items_table, window)
    )

    @arrow_udf(_MATCH_SCHEMA)
    def find_matches(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return get_index().search(texts, span_lists)

    spans = coalesce(
        previous_spans, array().cast("array<struct<start: bigint, end: bigint>>")
    )
    return with_struct_fields(rows, find_matches(text_bytes(rows, text_col), spans))


def _with_previous_matches(
    docs: DataFrame, parts: Sequence[DataFrame], window: int
) -> DataFrame:
    """Nest ``docs`` in a ``row`` struct and add the matches from ``parts`` as ``earlier_spans`` and ``earlier_ids``."""
    if not parts:
        return nest_row(docs, earlier_spans=lit(None), earlier_ids=lit(None))
    digest = unhex(sha2("text", 256))
    texts_df = docs.select(digest.alias("digest"), "text")
    result_dfs = (
        _search_benchmark_part(texts_df, "text", lit(None), part, window).drop("text")
        for part in parts
    )
    matches_df = reduce(
        DataFrame.union,
        (staged(df.filter("size(spans) > 0").distinct()) for df in result_dfs),
    )
    aggregated_df = matches_df.groupBy("digest").agg(
        flatten(collect_list("spans")).alias("earlier_spans"),
        flatten(collect_list("item_ids")).alias("earlier_ids"),
    )
    return skew_safe_join(
        nest_row(docs, digest=digest), staged(aggregated_df), ["digest"], "left"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Search ``text`` for benchmark n-grams and add ``n_words``, ``spans``, ``n_hit``, ``item_ids``, ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. ``benchmark`` must have
    ``item_id`` and ``text`` columns. Every n-gram of ``window`` words in an item is searched for, or the whole item if
    it is shorter. ``spans`` holds the word ranges covered by any match (zero-based ``start``, exclusive ``end``), and
    ``n_hit`` counts those words. ``item_ids`` holds the matched item ids as distinct, sorted strings.

    Null and empty texts have no words, and texts are never truncated. Items with a null id still match but are omitted
    from ``item_ids``. Duplicate rows and other columns are preserved, except that output columns overwrite existing
    ones of the same name. Empty input gives empty output, and an empty benchmark matches nothing. ``max_part_bytes``
    does not affect the result.
    """
    if min(window, max_part_bytes) < 1:
        raise ValueError("The window and the size of a part must be positive.")
    *previous_parts, last_part = _split_benchmark(benchmark, max_part_bytes)
    matches_df = _search_benchmark_part(
        _with_previous_matches(docs, previous_parts, window),
        "row.text",
        col("earlier_spans"),
        last_part,
        window,
    )
    return unnest_row(
        matches_df,
        n_words=col("n_words"),
        spans=col("spans"),
        n_hit=expr(
            "aggregate(spans, 0L, (words, span) -> words + span.end - span.start)"
        ),
        item_ids=expr(
            "sort_array(array_compact(array_union(item_ids, coalesce(earlier_ids, array()))))"
        ),
        contaminated=size("spans") > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.0, **search: int
) -> DataFrame:
    """Keep, unchanged, the rows where :func:`find_contamination` matches at most ``max_hit_share`` of the words."""
    matches_df = find_contamination(
        nest_row(docs, text=col("text")), benchmark, **search
    )
    clean_df = matches_df.filter(col("n_hit") <= max_hit_share * col("n_words"))
    return clean_df.select(*(f"row.{name}" for name in passthrough_columns(docs)))


def _extract_clean_passages(
    text: bytes, spans: Sequence[Mapping[str, int]], margin: int, min_words: int
) -> list[dict]:
    """Return the passages of at least ``min_words`` words that are more than ``margin`` words from every span."""
    is_word_byte = (
        np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != _SPACE
    )
    byte_starts, byte_ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    byte_starts[0], byte_ends[-1] = 0, len(text)
    passage_starts = [0, *(span["end"] + margin for span in spans)]
    passage_ends = [*(span["start"] - margin for span in spans), len(byte_starts)]
    word_ranges = (
        (start, end)
        for start, end in zip(passage_starts, passage_ends, strict=True)
        if end - start >= min_words
    )
    return [
        {"first_word": start, "text": text[byte_starts[start] : byte_ends[end - 1]]}
        for start, end in word_ranges
    ]


def clean_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    margin: int = 0,
    min_words: int = 1,
    **search: int,
) -> DataFrame:
    """Split documents into uncontaminated passages, so that a single match does not discard a long document.

    Spans matched by :func:`find_contamination` are removed along with ``margin`` words on either side, which may
    contain an item's answer. Each remaining passage of at least ``min_words`` words becomes a row with its original
    ``text``, its index ``passage`` and its word offset ``first_word``, both zero-based. Passages are not concatenated,
    because that could create a new match.

    A document with no matches is returned unchanged as one passage, even if it is null, empty or short. A fully
    contaminated document produces no rows. Texts are never truncated, and empty input gives empty output. Duplicate
    rows and other columns are preserved, except that output columns overwrite existing ones of the same name.
    """
    if margin < 0 or min_words < 1:
        raise ValueError(
            "The margin must not be negative, and a passage must have a word."
        )

    @arrow_udf("array<struct<first_word: bigint, text: binary>>")
    def split_passages(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        result_type = pa.list_(
            pa.struct({"first_word": pa.int64(), "text": pa.binary()})
        )
        return pa.array(
            [
                (
                    _extract_clean_passages(text, spans, margin, min_words)
                    if spans
                    else None
                )
                for text, spans in rows
            ],
            result_type,
        )

    matches_df = find_contamination(
        nest_row(docs, text=col("text")), benchmark, **search
    )
    passages = split_passages(expr("if(contaminated, binary(text), NULL)"), "spans")
    whole_document = expr("array(struct(0L AS first_word, binary(text) AS text))")
    passages_df = matches_df.select(
        "row", posexplode(coalesce(passages, whole_document)).alias("passage", "kept")
    )
    text = col("kept.text").cast("string")
    return unnest_row(
        passages_df,
        text=text,
        passage=col("passage"),
        first_word=col("kept.first_word"),
    )


def summarize_leaked_items(matches_df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Aggregate :func:`find_contamination` results by benchmark item, so a model can be evaluated on unseen items.

    Returns one row per distinct non-null ``item_id``, with the number of matching rows, ``n_documents``, and their
    smallest id, ``first_doc_id``. These are 0 and null for unmatched items. Duplicate rows are counted separately,
    other columns are ignored, and an empty benchmark gives empty output.
    """
    matches_by_item = matches_df.select(
        explode("item_ids").alias("item"), "doc_id"
    ).groupBy("item")
    item_stats_df = matches_by_item.agg(
        count("*").alias("n_documents"), F.min("doc_id").alias("first_doc_id")
    )
    items_df = (
        benchmark.selectExpr("item_id", "string(item_id) AS item")
        .filter("item IS NOT NULL")
        .distinct()
    )
    return items_df.join(item_stats_df, "item", "left").select(
        "item_id", coalesce_zero("n_documents"), "first_doc_id"
    )
