"""Frequent phrase mining with the partition algorithm of Savasere, Omiecinski and Navathe (SON, 1995).

A phrase that occurs ``min_count`` times in the corpus must reach, in at least one shard, that shard's proportional
share of ``min_count``. The algorithm has three steps:

1. Mine each shard in full at its local support threshold.
2. Union the locally frequent phrases of all shards to form the candidate set.
3. Count the candidates exactly over the whole corpus.

With ``min_count`` or more shards, the local support would be 1 and nothing would be pruned. The shard count therefore
stays small regardless of corpus size, and each shard is mined by many tasks: its text is split into *chunks*, and its
phrases are counted in hash partitions called *slices*. The first two steps shuffle only hashes, about three bytes each.
A hash collision can add a false candidate but never drop a true one, and the third step counts the actual phrases.
Nothing is broadcast: each chunk receives only the candidates that occur in it.

Hashes are shuffled in compressed *blocks*. The slice count grows with the corpus while the chunk size is fixed, so
beyond a few thousand slices a chunk is partitioned only into *runs* of consecutive slices. Groups of chunks (the
``team`` column) then merge their blocks and repartition them more finely, and the candidates return through the same
levels. This keeps a few hundred hashes per block at any scale. The exact counts are also packed into blocks and
pre-aggregated per chunk group before phrases are expanded into Spark rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from helixrisk.llm.sightings import plan_bucket_spans
from helixrisk.llm.texts import build_binary_array, text_bytes
from helixrisk.staging import staged

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_SPACE, _PIECE_END = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + b"\t" + PHRASE_DELIMITERS,
    ascii_lowercase.encode() + b" " + b"\n" * len(PHRASE_DELIMITERS),
)
# A key is a slice index followed by this many hash bits, giving a few hundred possible values per phrase in the slice.
_SLICE_BITS = 30
_CHUNKS_PER_SLICE = 3
_MAX_CHUNKS_PER_COUNT_GROUP = 1024
# Phrases with the same two-word prefix compress well together, but larger families are spread across buckets.
_MAX_FAMILY_SIZE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = "source bigint, shard bigint, run bigint, keys binary"


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Phrase mining settings. ``shards`` and ``chunk_bytes`` only control partitioning and never affect the result.

    A task needs memory of about 20 times ``chunk_bytes`` or 20 times its longest text, whichever is larger.
    """

    min_count: int = 10
    max_words: int = 3
    shards: int = 3
    chunk_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.min_count, self.max_words, self.shards, self.chunk_bytes) < 1:
            raise ValueError("The settings of phrase mining must be positive.")


def compute_local_supports(
    shard_bytes: Mapping[int, int], min_count: int
) -> dict[int, int]:
    """Return each shard's share of ``min_count``, rounded up. A frequent phrase reaches at least one of these."""
    total_bytes = sum(shard_bytes.values())
    return {
        shard: -(-min_count * size // total_bytes)
        for shard, size in shard_bytes.items()
    }


class _ChunkWords:
    """A chunk's tokenized text for one language. Hashes and counts the phrases within each delimited segment."""

    def __init__(self, lang: bytes, content: bytes):
        data = np.frombuffer(zstandard.decompress(content), np.uint8)
        in_word = (data != _SPACE) & (data != _PIECE_END)
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        self.lang = lang
        self._words = build_binary_array(
            data[in_word], np.append(0, np.cumsum(ends - starts))
        )
        self._piece = np.searchsorted(np.flatnonzero(data == _PIECE_END), starts)

    def keys(
        self, max_words: int, n_slices: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(n_words, start word indices, hash keys)`` for the phrases of each length."""
        encoded = self._words.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        hashes = np.full(len(word_hashes), xxh3_64_intdigest(self.lang), np.uint64)
        for offset in range(min(max_words, len(word_hashes))):
            hashes = (
                hashes[: len(word_hashes) - offset] ^ word_hashes[offset:]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            starts = np.flatnonzero(self._piece[: len(hashes)] == self._piece[offset:])
            yield offset + 1, starts, (
                hashes[starts] % np.uint64(n_slices << _SLICE_BITS)
            ).view(np.int64)

    def tally(
        self, candidates: pa.Array, max_words: int, n_slices: int
    ) -> Iterator[pa.Table]:
        """Yield the exact ``count`` of each phrase whose ``key`` is a candidate.

        ``entry`` is the hex-encoded language followed by the words, separated by spaces. ``family`` is the key of the
        first two words. An extra entry for the empty phrase holds the total word count.
        """
        lang_hex = self.lang.hex().encode()
        families = np.zeros(len(self._words), np.int64)
        ngrams = list(self.keys(max_words, n_slices))
        is_candidate = pc.is_in(
            _concat_arrays(keys for *_, keys in ngrams), candidates
        ).to_numpy(zero_copy_only=False)
        for n_words, starts, keys in ngrams:
            if n_words <= 2:
                families[starts] = keys
            mask, is_candidate = np.split(is_candidate, [len(starts)])
            words = (
                self._words.take(starts[mask] + offset) for offset in range(n_words)
            )
            entries = pc.binary_join_element_wise(
                lang_hex, *words, b" "
            ).dictionary_encode()
            entry_idx = np.empty(len(entries.dictionary), np.int64)
            entry_idx[entries.indices] = np.flatnonzero(mask)
            columns = {
                "count": np.bincount(entries.indices),
                "key": keys[entry_idx],
                "family": families[starts[entry_idx]],
            }
            yield pa.table({"entry": entries.dictionary, **columns})
        if ngrams:
            yield pa.table(
                {
                    "entry": [lang_hex],
                    "count": [len(self._words)],
                    "key": [0],
                    "family": [0],
                }
            )


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress small integers, transposing them into byte planes so that the zero high bytes are contiguous."""
    return zstandard.compress(
        numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(planes), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )


def _delta_encode_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys."""
    return _compress_ints(np.diff(keys, prepend=0))


def _delta_decode_keys(blocks: pa.Table) -> Iterator[np.ndarray]:
    return (
        np.cumsum(_decompress_ints(packed)) for packed in blocks["keys"].to_pylist()
    )


def _concat_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *arrays])


def _cap_duplicates(keys: np.ndarray, limit: int) -> np.ndarray:
    """Keep at most ``limit`` occurrences of each value in the sorted ``keys``."""
    return np.append(keys[:limit], keys[limit:][keys[limit:] != keys[:-limit]])


def _build_key_blocks(
    source: int, shard: int, keys: np.ndarray, support: int, span: int
) -> pa.Table:
    """Pack ``keys`` into one block per run of ``span`` slices, dropping duplicates beyond the local support."""
    keys = _cap_duplicates(np.sort(keys), support)
    runs = keys // (span << _SLICE_BITS)
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    metadata = {
        "source": np.full(len(starts), source),
        "shard": np.full(len(starts), shard),
        "run": runs[starts],
    }
    return pa.table(
        metadata
        | {
            "keys": pa.array(
                map(_delta_encode_keys, np.split(keys, starts)[1:]), pa.binary()
            )
        }
    )


def _chunk_corpus(docs: DataFrame, config: PhraseMiningConfig) -> DataFrame:
    """Split the normalised corpus into chunks and assign them to shards round-robin. Staging keeps chunk ids stable."""
    texts_type = pa.list_(pa.struct({"lang": pa.binary(), "content": pa.binary()}))

    def build_chunk(
        texts_by_lang: Mapping[bytes, list[bytes]], size: int
    ) -> pa.RecordBatch:
        joined = (
            (lang, b"\n".join([*texts, b""]).translate(_NORMALIZATION_TABLE))
            for lang, texts in texts_by_lang.items()
        )
        texts = [(lang, zstandard.compress(text, 1)) for lang, text in joined]
        return pa.record_batch({"size": [size], "texts": pa.array([texts], texts_type)})

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_by_lang, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                texts_by_lang[lang].append(text)
                size += len(text) + 1
                if size >= config.chunk_bytes:
                    yield build_chunk(texts_by_lang, size)
                    texts_by_lang, size = defaultdict(list), 0
        if texts_by_lang:
            yield build_chunk(texts_by_lang, size)

    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).cast("binary")
    texts = docs.select(lang.alias("lang"), text_bytes(docs).alias("text"))
    chunks = texts.mapInArrow(
        iter_chunks, "size bigint, texts array<struct<lang: binary, content: binary>>"
    )
    chunks_with_id = staged(chunks.withColumn("chunk", monotonically_increasing_id()))
    return chunks_with_id.withColumn("shard", col("chunk") % config.shards)


def _extract_phrase_keys(
    chunks: DataFrame,
    supports: Mapping[int, int],
    max_words: int,
    n_slices: int,
    span: int,
) -> DataFrame:
    """Hash all phrases into key blocks, with the chunk id as each block's ``source``."""

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            keys = _concat_arrays(
                keys
                for text in chunk["texts"]
                for _, _, keys in _ChunkWords(**text).keys(max_words, n_slices)
            )
            yield from _build_key_blocks(
                chunk["chunk"], chunk["shard"], keys, supports[chunk["shard"]], span
            ).to_batches()

    return chunks.mapInArrow(hash_phrases, _BLOCK_SCHEMA)


def _find_locally_frequent_keys(
    blocks: DataFrame, supports: Mapping[int, int]
) -> DataFrame:
    """Return the ``keys`` that reach the shard's local support, for each shard and slice."""

    def filter_frequent(group: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _concat_arrays(_delta_decode_keys(group)), return_counts=True
        )
        frequent_keys = keys[counts >= supports[group["shard"][0].as_py()]]
        return pa.table(
            {"run": group["run"][:1], "keys": [_delta_encode_keys(frequent_keys)]}
        )

    return blocks.groupBy("shard", "run").applyInArrow(
        filter_frequent, "run bigint, keys binary"
    )


def _narrowed(found: pa.Table, blocks: pa.Table) -> pa.Table:
    """Filter each block to its distinct keys that also appear in ``found``."""
    block_keys = [_cap_duplicates(keys, 1) for keys in _delta_decode_keys(blocks)]
    is_candidate = pc.is_in(
        _concat_arrays(block_keys), pa.array(_concat_arrays(_delta_decode_keys(found)))
    ).to_numpy(zero_copy_only=False)
    masks = np.split(
        is_candidate, np.cumsum(list(map(len, block_keys)), dtype=np.int64)
    )
    filtered_keys = [
        _delta_encode_keys(keys[mask])
        for keys, mask in zip(block_keys, masks[:-1], strict=True)
    ]
    return blocks.select(["source", "shard", "run"]).append_column(
        "keys", pa.array(filtered_keys, pa.binary())
    )


def _candidates(
    blocks: DataFrame, supports: Mapping[int, int], spans: Sequence[int]
) -> DataFrame:
    """Filter blocks of ``spans[0]`` slices each to the keys that are locally frequent in any shard."""
    span, *finer_spans = spans

    def split_blocks(group: pa.Table) -> pa.Table:
        source, shard = (group[name][0].as_py() for name in ("team", "shard"))
        return _build_key_blocks(
            source,
            shard,
            _concat_arrays(_delta_decode_keys(group)),
            supports[shard],
            finer_spans[0],
        )

    if finer_spans:
        group_cols = ["shard", "run", "team"]
        blocks = blocks.withColumn("team", pmod(xxhash64("source"), lit(span)))
        finer_candidates = _candidates(
            blocks.groupBy(group_cols).applyInArrow(split_blocks, _BLOCK_SCHEMA),
            supports,
            finer_spans,
        )
        found = finer_candidates.selectExpr(
            "shard",
            f"run DIV {span // finer_spans[0]} AS run",
            "source AS team",
            "keys",
        )
    else:
        all_shards = explode(lit(list(supports)).cast("array<bigint>"))
        group_cols = ["shard", "run"]
        found = _find_locally_frequent_keys(blocks, supports).withColumn(
            "shard", all_shards
        )
    return (
        found.groupBy(group_cols)
        .cogroup(blocks.groupBy(group_cols))
        .applyInArrow(_narrowed, _BLOCK_SCHEMA)
    )


def _pack_counts(phrase_counts: pa.Table, buckets: int) -> dict[str, pa.Array]:
    """Pack a chunk's phrase counts into compressed ``entries`` and ``counts`` per ``bucket``."""
    families = phrase_counts["family"].to_numpy()
    family_ids = pa.array(families).dictionary_encode().indices.to_numpy()
    bucket_ids = (
        np.where(
            np.bincount(family_ids)[family_ids] > _MAX_FAMILY_SIZE,
            phrase_counts["key"].to_numpy(),
            families,
        )
        % buckets
    )
    order = np.lexsort([family_ids, bucket_ids])
    offsets = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1, append=-1))
    lines = pc.binary_join(
        pa.LargeListArray.from_arrays(
            offsets, phrase_counts["entry"].combine_chunks().take(order)
        ),
        b"\n",
    )
    return {
        "bucket": pa.array(bucket_ids[order[offsets[:-1]]]),
        "entries": pa.array(map(zstandard.compress, lines.to_pylist())),
        "counts": pa.array(
            map(
                _compress_ints,
                np.split(phrase_counts["count"].to_numpy()[order], offsets[1:-1]),
            )
        ),
    }


def _sum_counts(blocks: pa.Table) -> pa.Table:
    lines = pa.array(map(zstandard.decompress, blocks["entries"].to_pylist()))
    counts = _concat_arrays(map(_decompress_ints, blocks["counts"].to_pylist()))
    table = pa.table(
        {"entry": pc.split_pattern(lines, "\n").flatten(), "count": counts}
    )
    return (
        table.group_by("entry", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(table.column_names)
    )


def _count_candidate_entries(
    chunks: DataFrame,
    candidates: DataFrame,
    max_words: int,
    n_slices: int,
    n_chunks: int,
) -> DataFrame:
    """Count each candidate ``entry`` exactly, returning one or a few partial counts per chunk group."""
    n_groups = math.ceil(n_chunks / _MAX_CHUNKS_PER_COUNT_GROUP)

    def count_chunk(chunk: pa.Table, found: pa.Table) -> pa.Table:
        candidate_keys = pa.array(_concat_arrays(_delta_decode_keys(found)))
        texts = chunk["texts"][0].as_py()
        count_tables = [
            table
            for text in texts
            for table in _ChunkWords(**text).tally(candidate_keys, max_words, n_slices)
        ]
        if not count_tables:
            return pa.table({})
        blocks = _pack_counts(
            pa.concat_tables(count_tables), math.ceil(n_chunks / n_groups)
        )
        return pa.table(
            {"chunk": pa.repeat(chunk["chunk"][0], len(blocks["bucket"])), **blocks}
        )

    cogrouped = (
        chunks.select("chunk", "texts")
        .groupBy("chunk")
        .cogroup(candidates.groupBy("source"))
    )
    blocks = cogrouped.applyInArrow(
        count_chunk, "chunk bigint, bucket bigint, entries binary, counts binary"
    )
    grouped = blocks.withColumn("team", pmod(xxhash64("chunk"), lit(n_groups))).groupBy(
        "team", "bucket"
    )
    return grouped.applyInArrow(_sum_counts, "entry binary, count bigint")


def count_candidate_phrases(docs: DataFrame, config: PhraseMiningConfig) -> DataFrame:
    """Count all candidate phrases. Unlike :func:`find_frequent_phrases`, this keeps those below ``min_count``."""
    chunks = _chunk_corpus(docs, config)
    shard_stats = (
        chunks.groupBy("shard")
        .agg(F.sum("size").alias("size"), count("*").alias("chunks"))
        .collect()
    )
    supports = compute_local_supports(
        {row.shard: row.size for row in shard_stats}, config.min_count
    )
    max_shard_bytes = max((row.size for row in shard_stats), default=1)
    n_slices = math.ceil(
        max_shard_bytes * config.max_words / _CHUNKS_PER_SLICE / config.chunk_bytes
    )

    spans = plan_bucket_spans(n_slices)
    candidates = _candidates(
        _extract_phrase_keys(chunks, supports, config.max_words, n_slices, spans[0]),
        supports,
        spans,
    )
    return (
        _count_candidate_entries(
            chunks,
            candidates,
            config.max_words,
            n_slices,
            max(1, sum(row.chunks for row in shard_stats)),
        )
        .groupBy(col("entry").cast("string").alias("entry"))
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "string(unhex(substring_index(entry, ' ', 1))) AS lang",
            "substring(entry, length(substring_index(entry, ' ', 1)) + 2) AS phrase",
            "octet_length(entry) - octet_length(replace(entry, ' ')) AS n_words",
            "count",
        )
    )


def find_frequent_phrases(
    docs: DataFrame, config: PhraseMiningConfig | None = None
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for every word or phrase that reaches ``min_count``.

    Texts are lower-cased (A-Z only), split into segments at :data:`PHRASE_DELIMITERS`, and tokenized on spaces and
    tabs. Every occurrence within a segment is counted, including overlapping ones. Each language with at least one word
    also gets a row for the empty phrase, holding its total word count. A null ``lang`` is treated as
    :data:`UNKNOWN_LANGUAGE` and a null ``text`` as empty. Texts are never truncated, duplicate rows are counted
    separately, other columns are ignored, and empty input produces empty output.
    """
    config = config or PhraseMiningConfig()
    return count_candidate_phrases(docs, config).filter(
        (col("count") >= config.min_count) | (col("n_words") == 0)
    )
