"""Run and align two tokenizers within a task: A is byte-level BPE, and B is a SentencePiece BPE model."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from sentencepiece import SentencePieceProcessor

from helixrisk.errors import InvalidInputError, MissingInputError
from helixrisk.llm.texts import build_binary_array, flatten_binary_array
from helixrisk.llm.vocabulary import (
    TOKENIZER_DIR_ENV_VAR,
    BatchEncoder,
    ChunkEncoder,
    Vocabulary,
    read_vocabulary,
    token_bytes,
)

DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"

_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Detects models that normalize their input: they change the ligature or the spaces in this text.
_NORMALIZATION_PROBE = " a  \N{LATIN SMALL LIGATURE FI} "


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of the two tokenizer files."""

    byte_level: Vocabulary
    piece_model: bytes


def read_tokenizer_pair(
    byte_level_path: str | None = None, piece_path: str | None = None
) -> TokenizerPair:
    """Read both tokenizer files on the driver, by default from the directory named by :data:`TOKENIZER_DIR_ENV_VAR`."""
    model_path = Path(
        piece_path
        or Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), DEFAULT_SENTENCEPIECE_FILE)
    )
    if not model_path.is_file():
        raise MissingInputError(
            f"No tokenizer at {model_path}: pass its path or set {TOKENIZER_DIR_ENV_VAR}."
        )
    model = model_path.read_bytes()
    if SentencePieceProcessor(model_proto=model).normalize(
        _NORMALIZATION_PROBE
    ) != f" {_NORMALIZATION_PROBE}".replace(" ", _SENTENCEPIECE_SPACE):
        raise InvalidInputError(
            f"{model_path} must add a leading space and leave texts as they are otherwise."
        )
    return TokenizerPair(read_vocabulary(byte_level_path), model)


class Tokens(NamedTuple):
    """The concatenated token ids of a batch of texts, with offsets for each text's start and the last text's end."""

    ids: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep only the tokens of the texts selected by ``mask``; the other texts become empty."""
        counts = np.diff(self.offsets)
        return Tokens(
            self.ids[np.repeat(mask, counts)], np.append(0, np.cumsum(counts * mask))
        )


class TokenizerAdapter:
    """Wraps a tokenizer's ``encoder`` and its mapping from token ids to bytes."""

    def __init__(self, encoder: ChunkEncoder, id_to_bytes: Sequence[bytes]):
        self._encoder = encoder
        self._spellings = pa.array(id_to_bytes, pa.large_binary())
        self.lengths = np.array(list(map(len, id_to_bytes)))

    def encode(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Return the tokens of binary ``texts`` and a mask of the texts that round-trip losslessly."""
        tokens = Tokens(*self._encoder.encode(texts))
        data, token_starts = flatten_binary_array(self._spellings.take(tokens.ids))
        return tokens, pc.equal(
            build_binary_array(data, token_starts[tokens.offsets]), texts
        ).to_numpy(zero_copy_only=False)


def build_byte_level_adapter(vocabulary: Vocabulary) -> TokenizerAdapter:
    """Build tokenizer A, which treats special token strings as plain text."""
    tokenizer = tokenizers.Tokenizer.from_str(vocabulary.source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    encoder = BatchEncoder(
        vocabulary, lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids
    )
    return TokenizerAdapter(encoder, token_bytes(vocabulary))


def build_sentencepiece_adapter(model: bytes) -> TokenizerAdapter:
    """Build tokenizer B, for texts that already have the leading space SentencePiece would add.

    BPE never merges two bytes that are not adjacent in any piece, so a text can be split between such bytes. Each chunk
    is prefixed with a sentinel control character that no piece contains, which separates it from the added space.
    """
    processor = SentencePieceProcessor(model_proto=model)
    pieces = enumerate(map(processor.id_to_piece, range(processor.vocab_size())))
    id_to_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )
        for token_id, piece in pieces
    ]
    can_split = np.ones((256, 256), np.uint8)
    can_split[
        tuple(
            np.transpose(
                [pair for piece_bytes in id_to_bytes for pair in pairwise(piece_bytes)]
            )
        )
    ] = 0
    sentinel = chr(
        next(
            byte
            for byte in range(1, 32)
            if can_split[byte].all() and can_split[:, byte].all()
        )
    )
    can_split[:, _CONTINUATION_BYTES] = 0
    n_prefix_tokens = len(processor.encode(sentinel))
    return TokenizerAdapter(
        ChunkEncoder(
            can_split.ravel(),
            lambda chunk: processor.encode(sentinel + chunk)[n_prefix_tokens:],
        ),
        id_to_bytes,
    )


class TokenAligner:
    """Tokenizes batches of texts with both tokenizers and aligns the tokens by byte span."""

    def __init__(self, pair: TokenizerPair):
        self._a = build_byte_level_adapter(pair.byte_level)
        self._b = build_sentencepiece_adapter(pair.piece_model)
        self._n_ids = max(len(self._a.lengths), len(self._b.lengths))
        delimited_ids = [
            f"{token_id}{delimiter}"
            for delimiter in (",", "|", ";", "")
            for token_id in range(self._n_ids)
        ]
        self._marked_ids = pa.array(delimited_ids, pa.large_binary())

    def _groups(
        self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray
    ) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, given each group's last token index on both sides."""
        group_sizes = np.column_stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
        )
        is_from_a = np.repeat(
            np.tile([True, False], len(group_sizes)), group_sizes.ravel()
        )
        entries = np.empty(len(is_from_a), np.int32)
        offsets = a.offsets + b.offsets
        entries[is_from_a], entries[~is_from_a] = a.ids, b.ids
        entries[last_a + last_b + 1 - group_sizes[:, 1]] += self._n_ids
        entries[last_a + last_b + 1] += 2 * self._n_ids
        entries[offsets[1:][np.diff(offsets) > 0] - 1] += self._n_ids
        data, entry_starts = flatten_binary_array(self._marked_ids.take(entries))
        return build_binary_array(data, entry_starts[offsets]).view(pa.string())

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return the columns described in :func:`helixrisk.llm.alignment.align_distinct_texts` for binary ``texts``."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        (a, a_lossless), (b, b_lossless) = self._a.encode(
            prefixed_texts
        ), self._b.encode(prefixed_texts)
        a = a.only(a_lossless & b_lossless)
        b = b.only(a_lossless & b_lossless)

        # Each byte span between consecutive token boundaries lies within one token on each side, so it forms one link.
        a_ends = np.cumsum(self._a.lengths[a.ids])
        b_ends = np.cumsum(self._b.lengths[b.ids])
        boundary_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        boundary_flags[a_ends] = 1
        boundary_flags[b_ends] |= 2
        boundary_flags = boundary_flags[np.flatnonzero(boundary_flags)]
        link_a, link_b = (
            np.cumsum(is_token_end, dtype=np.int64) - is_token_end
            for is_token_end in (boundary_flags & 1, boundary_flags >> 1)
        )
        group_ends = np.flatnonzero(boundary_flags == 3)
        last_a = link_a[group_ends]
        last_b = link_b[group_ends]

        pairs = a.ids[link_a].astype(np.int64) << 32 | b.ids[link_b]
        link_offsets = np.searchsorted(link_a, a.offsets)
        for start, end in pairwise(link_offsets):
            pairs[start:end].sort()
        is_run_start = np.diff(pairs, prepend=-1, append=-1) != 0
        is_run_start[link_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        run_offsets = np.searchsorted(run_starts, link_offsets).astype(np.int32)
        return {
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(np.searchsorted(last_a, a.offsets)),
            "n_links": np.diff(link_offsets),
            "groups": self._groups(a, b, last_a, last_b),
            "pairs": pa.ListArray.from_arrays(run_offsets, pairs[run_starts[:-1]]),
            "repeats": pa.ListArray.from_arrays(
                run_offsets, np.diff(run_starts).astype(np.int32)
            ),
        }
