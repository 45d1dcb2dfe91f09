"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is built from its length histogram,
which has at most ``capacity`` rows. The plan is a short list of patterns with repeat counts. Spark then ranks the
pieces of each length and computes their positions arithmetically, so the packing is global at any corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from helixrisk.errors import InvalidInputError
from helixrisk.llm.rows import nest_row, unnest_row
from helixrisk.llm.texts import build_binary_array, text_bytes
from helixrisk.llm.vocabulary import BatchEncoder, Vocabulary
from helixrisk.llm.workers import cache_per_worker
from helixrisk.operators.ranking import with_row_number
from helixrisk.staging import staged

SEQUENCE_TOKENS = 2048

_ALLOCATION_COLUMNS = [
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def _build_tokenizers_encoder(vocabulary: Vocabulary) -> BatchEncoder:
    tokenizer = tokenizers.Tokenizer.from_str(vocabulary.source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return BatchEncoder(
        vocabulary, lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids
    )


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split only documents that are longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (32-bit, little-endian). The first piece holds the remainder and all others are full. A null or empty text yields
    only ``eos_id``. Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_tokenizers_encoder(vocabulary)
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = get_encoder().encode(batch["text"])
            full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
            row_indices = np.repeat(np.arange(len(batch)), full_pieces + 1)
            piece = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            end = remainder[row_indices] + 1 + piece * capacity
            length = np.minimum(end, capacity)
            token_bytes = build_binary_array(
                np.insert(ids, offsets[1:], eos_id), np.append(0, np.cumsum(length))
            )
            columns = [
                batch["doc_id"].take(row_indices),
                piece.astype(np.int32),
                end - length,
                length,
                token_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_bytes(docs).alias("text")
    )
    return texts.mapInArrow(
        split_into_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def find_best_fit_combination(
    available: Mapping[int, int], free_space: int
) -> Counter[int]:
    """Return the combination of lengths that best fills ``free_space`` without exceeding it.

    ``available`` maps lengths to counts, in descending order of length. Bit n of ``subset_sums`` is set if some
    combination adds up to n. The search stops at the first exact fit, which saves short pieces, the easiest to place,
    for the sequences that need them.
    """
    subset_sums = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length, count in available.items():
        for _ in range(min(count, free_space // length)):
            new_sums = (subset_sums | subset_sums << length) & capacity_mask
            if new_sums == subset_sums:
                break
            history.append((length, subset_sums))
            subset_sums = new_sums
        if subset_sums >> free_space:
            break

    combination = Counter()
    total = subset_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns, each made of the longest remaining piece and the best-fit combination for the rest.

    A combination remains the best fit until its pieces run out, so it is yielded once, with its sequence count. Each
    pattern at least halves the count of some length, so the number of patterns depends on the capacity, not the corpus.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = find_best_fit_combination(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        yield pattern, num_sequences
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]


def _build_allocation_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map the rank ranges of each length to patterns, with the first sequence id and token offset of each range."""
    rows, allocated, first_sequence = [], Counter(), 0
    for pattern, num_sequences in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    allocated[length] + 1,
                    count * num_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            allocated[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_ALLOCATION_COLUMNS)).T),
        _ALLOCATION_COLUMNS,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, with no gaps from the start of the sequence.

    Every ``length`` must be between 1 and ``capacity``, or :class:`InvalidInputError` is raised. Pieces of equal length
    are placed by ``order``; duplicate rows each get their own position, in unspecified order. All other columns pass
    through, and empty input gives empty output. Output columns overwrite existing columns of the same name.
    """
    length = col("length").cast("bigint")
    staged_df = staged(
        nest_row(
            pieces,
            length=length,
            place=struct(*order),
            number=monotonically_increasing_id(),
        )
    )
    histogram = dict(
        staged_df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise InvalidInputError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    allocations = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_allocation_table(histogram, capacity)
        )
    )
    positions = (
        with_row_number(staged_df.drop("row"), ["length"], ["place", "number"], "rank")
        .join(allocations, "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "number",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return unnest_row(
        staged_df.join(positions, "number"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and ``pieces`` metadata for attention masks.

    Empty input gives empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.piece)) AS pieces",
        )
    )
