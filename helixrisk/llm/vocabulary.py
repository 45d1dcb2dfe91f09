"""Byte-level BPE vocabularies, and batch encoding that tokenizes each distinct chunk of text only once."""

import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.llm.texts import build_binary_array, flatten_binary_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 48

_BETWEEN, _BEFORE = 1, 2
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file, validated as plain byte-level BPE."""

    source: str
    special_tokens: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file on the submitting machine, by default DEFAULT_TOKENIZER_FILE under ``$TOKENIZER_DIR``."""
    file = Path(
        path or Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), DEFAULT_TOKENIZER_FILE)
    )
    if not file.is_file():
        raise MissingInputError(
            f"No tokenizer at {file}: pass its path or set {TOKENIZER_DIR_ENV_VAR}."
        )
    source = file.read_text(encoding="utf-8")
    spec = json.loads(source)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise InvalidInputError(f"{file} is not a plain byte-level BPE tokenizer.")
    return Vocabulary(source, {token["content"]: token["id"] for token in added_tokens})


def token_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """Return the bytes of each token, indexed by token id. Unused ids map to empty bytes."""
    # Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    bytes_by_id = {
        token_id: token.encode()
        for token, token_id in vocabulary.special_tokens.items()
    }
    for token, token_id in json.loads(vocabulary.source)["model"]["vocab"].items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(byte_decoder).encode("latin-1")
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _build_split_table(special_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that byte-level BPE pre-tokenization always splits between or before.

    It splits between an ASCII letter and a following ASCII non-letter, and before the last space preceding a word.
    """
    split_table = np.zeros((256, 256), np.uint8)
    letters = list(ascii_letters.encode())
    split_table[np.ix_(letters, np.setdiff1d(np.arange(128), letters))] = _BETWEEN
    split_table[
        ord(" "), np.setdiff1d(np.arange(33, 256), list(_WHITESPACE_LEAD_BYTES))
    ] = _BEFORE
    for token in special_tokens:
        for first, second in pairwise(b" " + token.encode()):
            split_table[first, second] = 0
        if token.endswith(" "):
            split_table[ord(" ")] = 0
    return split_table.ravel()


class ChunkEncoder:
    """Splits texts into chunks that no token can span, and calls ``encode_chunk`` only on cache misses.

    ``split_table`` has one entry per byte pair, set to 1 if no token spans the pair. Words repeat so often that nearly
    all of a corpus is encoded with vectorized operations and a bounded cache.
    """

    def __init__(
        self, split_table: np.ndarray, encode_chunk: Callable[[str], list[int]]
    ):
        self._cuts = split_table
        self._encode_chunk = encode_chunk
        self._cache: dict[bytes, bytes] = {}

    def _learn(self, chunk: bytes) -> bytes:
        ids = np.array(
            self._encode_chunk(chunk.decode(errors="replace")), "<i4"
        ).tobytes()
        if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
            if len(self._cache) >= MAX_CACHED_CHUNKS:
                self._cache.clear()
            self._cache[chunk] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary ``texts`` into concatenated int32 token ids, with each text's start offset and a final end."""
        data, text_offsets = flatten_binary_array(texts)
        split_types = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(split_types)] = split_types == _BEFORE
        is_boundary[1 : len(split_types) + 1] |= split_types == _BETWEEN
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = build_binary_array(data, boundaries).dictionary_encode()
        get_cached = self._cache.get
        encoded = [
            get_cached(chunk) or self._learn(chunk)
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, chunk_offsets = flatten_binary_array(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view("<i4"),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )


class BatchEncoder(ChunkEncoder):
    """A :class:`ChunkEncoder` that splits at byte-level BPE word boundaries."""

    def __init__(
        self, vocabulary: Vocabulary, encode_chunk: Callable[[str], list[int]]
    ):
        super().__init__(_build_split_table(vocabulary.special_tokens), encode_chunk)
