"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, and each segment keys one hash table. Two fingerprints within the distance
threshold nearly match in at least one segment, so each fingerprint probes a small Hamming ball around every segment and
verifies the candidates on all 64 bits. Only distinct fingerprints are indexed, so a group of exact duplicates costs the
same as one document.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline
from xxhash import xxh64_intdigest

from helixrisk.llm.groups import with_component_leaders
from helixrisk.llm.hamming import (
    FINGERPRINT_BITS,
    MAX_CELL_ROWS,
    split_bit_blocks,
    find_pairs_within_radius,
    signed,
)
from helixrisk.llm.ranges import HIGHEST
from helixrisk.llm.rows import nest_row, constant, unnest_row
from helixrisk.llm.texts import iter_segments, text_bytes
from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import first_per_key
from helixrisk.staging import staged

HASH_SEED = 42


def _count_set_bits(shingles: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    return (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed long: the bits set in more than half of its word shingle hashes."""
    bit_counts, n_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for segment in iter_segments(text):
        words += segment.lower().split()
        shingles = list(
            map(
                b" ".join,
                zip(*(words[shift:] for shift in range(shingle_words)), strict=False),
            )
        )
        bit_counts += _count_set_bits(shingles)
        n_shingles += len(shingles)
        words = words[len(shingles) :]
    if words and not n_shingles:
        bit_counts = _count_set_bits([b" ".join(words)])
        n_shingles = 1
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _hamming_ball_probes(
    max_distance: int, index_segments: int
) -> list[dict[str, int]]:
    """Return each segment's ``mask`` paired with every ``flip`` in its Hamming ball.

    A pair outside all balls differs in at least (radius + 1) bits per segment. The radii are the smallest for which
    that total exceeds ``max_distance``.
    """
    probes = []
    for segment_index, bits in enumerate(split_bit_blocks(index_segments)):
        bit_masks = [1 << bit for bit in bits]
        radius = (max_distance - segment_index) // index_segments
        flips = (
            sum(flipped)
            for n_bits in range(radius + 1)
            for flipped in combinations(bit_masks, n_bits)
        )
        probes += [
            {"mask": signed(sum(bit_masks)), "flip": signed(flip)} for flip in flips
        ]
    return probes


def find_fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int,
    index_segments: int = 2,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return all pairs of the distinct ``fingerprint`` values within ``max_distance``, up to once per segment.

    Segments work best with about log2(fingerprints) bits, so two 32-bit segments scale to billions of documents.
    """
    probes = constant(
        _hamming_ball_probes(max_distance, index_segments),
        "array<struct<mask: bigint, flip: bigint>>",
    )
    lookups_df = (
        fingerprints.select("fingerprint", inline(probes))
        # Matching is symmetric, so only the higher of two different segment values needs to probe for the other.
        .filter("(fingerprint ^ flip) & mask <= fingerprint & mask").selectExpr(
            "xxhash64(mask, (fingerprint ^ flip) & mask) AS cell",
            "mask",
            "cast(array() AS array<bigint>) AS earlier",
            "flip = 0 AS stored",
            "fingerprint",
        )
    )
    return find_pairs_within_radius(lookups_df, max_distance, max_cell_rows)


def _row_identity() -> Column:
    """Build a row key that sorts by ``doc_id`` (nulls last), then by text hash."""
    return expr(
        f"struct(coalesce(doc_id, {HIGHEST}L) AS place, xxhash64(text) AS variant, doc_id)"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``identity`` and fingerprint (``node``), and each fingerprint's component ``leader``."""

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprints_df = staged(
        docs.select(
            _row_identity().alias("identity"),
            simhash_udf(text_bytes(docs)).alias("node"),
        )
    )
    nodes_df = staged(
        fingerprints_df.groupBy("node").agg(F.min("identity").alias("first"))
    )
    return fingerprints_df, with_component_leaders(
        nodes_df,
        find_fingerprint_links(
            nodes_df.selectExpr("node AS fingerprint"), max_distance
        ),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace and A-Z is lowercased; texts are never truncated. A text shorter than a shingle
    counts as one shingle. Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    are all returned, and rows that share an id are grouped by their own texts. A row with a null id joins a group but
    never supplies its id, so a group with only null ids has a null ``component_id``. Other columns are ignored; empty
    input gives empty output.
    """
    fingerprints_df, leaders_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return skew_safe_join(fingerprints_df, leaders_df, ["node"]).selectExpr(
        "identity.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each group of :func:`find_near_duplicate_groups`.

    Ties between rows that share that id are broken by text hash.
    """
    _, leaders_df = _cluster_fingerprints(docs, shingle_words, max_distance)
    # Use plain columns as join keys so the join can reuse the deduplication shuffle.
    join_keys = {name: _row_identity()[name] for name in ("place", "variant")}
    deduplicated_df = first_per_key(
        nest_row(docs, **join_keys), list(join_keys), ["place"]
    )
    return unnest_row(
        deduplicated_df.join(
            leaders_df.filter("first = leader").select("leader.*"),
            list(join_keys),
            "left_semi",
        )
    )
