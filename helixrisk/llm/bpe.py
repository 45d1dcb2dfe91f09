"""Backtracking byte-pair encoding, with decoding through an offset table (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
concatenated text yields the same two tokens. Merges therefore never need to be replayed. The encoder takes the longest
token at each position, falls back to shorter ones until one is compatible with the previous token, and backtracks if
none is. A position it backtracks from is never revisited, which keeps the running time linear in the word length.
"""

import json
import math
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import pre_tokenizers

from helixrisk.llm.texts import build_binary_array, flatten_binary_array, text_bytes
from helixrisk.llm.vocabulary import BatchEncoder, Vocabulary, token_bytes
from helixrisk.llm.workers import limit_arrow_batch_size, cache_per_worker

MAX_PAIR_TABLE_SIZE = 1 << 18


class BacktrackingEncoder:
    """Encodes text to the same token ids as standard rank-ordered BPE merging."""

    def __init__(self, vocabulary: Vocabulary):
        model = json.loads(vocabulary.source)["model"]
        ids: dict[str, int] = model["vocab"]
        reachable = {
            token_text: token_id
            for token_text, token_id in ids.items()
            if len(token_text) == 1
        }
        self._merge_rank: dict[tuple[int, int], int] = {}
        # Maps each token to the merge that produces it: (rank, left id, right id). Single bytes have rank -1.
        self._origin = dict.fromkeys(reachable.values(), (-1, -1, -1))
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(ids[left], ids[right])
            ):
                reachable[left + right] = ids[left + right]
                self._origin[ids[left + right]] = (rank, ids[left], ids[right])
            self._merge_rank.setdefault((ids[left], ids[right]), rank)

        self._matcher = ahocorasick.Automaton()
        self._shorter: dict[int, tuple[int, int] | None] = {}
        for token_text, token_id in reachable.items():
            self._matcher.add_word(token_text, (token_id, len(token_text)))
            prefixes = (
                token_text[:length] for length in range(len(token_text) - 1, 0, -1)
            )
            self._shorter[token_id] = next(
                (
                    (reachable[prefix], len(prefix))
                    for prefix in prefixes
                    if prefix in reachable
                ),
                None,
            )
        self._matcher.make_automaton()

        # A full compatibility table would have billions of entries, so pairs are computed lazily and cached.
        self._compatible = lru_cache(MAX_PAIR_TABLE_SIZE)(self._stay_apart)
        self._special_ids = vocabulary.special_tokens
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's pre-tokenizer, because its Unicode tables define which characters are letters.
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges along their boundary, latest first, checking that no merge across it would apply earlier.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the merge across the boundary would win a tie.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _encode_word(self, word: str) -> list[int]:
        longest_matches = {
            end_index + 1 - match[1]: match
            for end_index, match in self._matcher.iter(word)
        }
        token_ids = []
        lengths = []
        dead_ends = set()
        position = 0
        token_id, length = longest_matches[0]
        while True:
            if position + length not in dead_ends and (
                not token_ids or self._compatible(token_ids[-1], token_id)
            ):
                token_ids.append(token_id)
                lengths.append(length)
                position += length
                if position == len(word):
                    return token_ids
                token_id, length = longest_matches[position]
            elif prefix_match := self._shorter[token_id]:
                token_id, length = prefix_match
            else:
                dead_ends.add(position)
                token_id, length = token_ids.pop(), lengths.pop()
                position -= length

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``. Special tokens in the text are mapped to their own ids."""
        ids = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                ids.append(self._special_ids[segment])
            else:
                for word, _ in self._splitter.pre_tokenize_str(segment):
                    ids += self._encode_word(word)
        return ids


def _build_token_table(vocabulary: Vocabulary) -> pa.Array:
    """Build an Arrow binary array of token bytes indexed by id, with a trailing empty entry for unknown ids."""
    return pa.array([*token_bytes(vocabulary), b""], pa.large_binary())


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, matching ``tokenizers`` output with no extra tokens added.

    Null and empty texts have no ids, and nothing is truncated or padded. Rows are encoded independently without a
    shuffle, so duplicate rows and all other columns are preserved, and empty input gives empty output. An existing
    ``ids`` column is overwritten.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        lambda: BatchEncoder(vocabulary, BacktrackingEncoder(vocabulary).encode),
    )

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    return docs.withColumn("ids", encode(text_bytes(docs)))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. An existing ``decoded`` column is overwritten.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)
    get_token_table = cache_per_worker(
        encoded_df.sparkSession, lambda: _build_token_table(vocabulary)
    )

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(get_token_table()) - 1
        data, token_offsets = flatten_binary_array(
            get_token_table().take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        row_ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        texts = build_binary_array(
            data, token_offsets[np.append(0, row_ends)]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return encoded_df.withColumn("decoded", decode("ids"))
