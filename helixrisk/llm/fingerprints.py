"""SimHash fingerprints (Charikar, 2002) and their search in permuted block tables (Manku, Jain and Das Sarma, 2007).

Uses only DataFrame functions. Terms are word bigrams, because unigrams would make all texts in a language look alike.
Each term is weighted by its length, a proxy for rarity that needs no corpus statistics, so stored fingerprints remain
comparable with those from later crawls. Every term contributes, with its weight capped at :data:`MAX_TERM_WEIGHT`.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count_if, expr, inline

from helixrisk.llm.hamming import (
    FINGERPRINT_BITS,
    MAX_CELL_ROWS,
    split_bit_blocks,
    find_pairs_within_radius,
    signed,
)
from helixrisk.llm.rows import constant
from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged

MAX_TERM_WEIGHT = 24


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and the row count ``copies`` per distinct (``doc_id``, text).

    Each term occurrence adds its weight to the bits set in its hash and subtracts it from the others. A fingerprint bit
    is 1 if its sum is positive, so ties give 0. Case and the type of ASCII whitespace are ignored, and texts are never
    truncated. Null, empty and blank texts have fingerprint 0. A null id is treated like any other id, other columns are
    ignored, and empty input gives empty output. Terms are aggregated map-side, so only the sums are shuffled.
    """
    words = docs.selectExpr(
        "doc_id",
        "xxhash64(text) AS variant",
        r"array_remove(split(lower(text), '\\s+'), '') AS words",
    )
    terms = words.selectExpr(
        "doc_id",
        "variant",
        "inline_outer(arrays_zip(words, slice(words, 2, array_size(words)))) AS (word, next)",
    ).selectExpr(
        "doc_id",
        "variant",
        "next IS NULL AS is_last",
        "xxhash64(word, next) AS hash",
        f"least(zeroifnull(octet_length(word)) + zeroifnull(octet_length(next)), {MAX_TERM_WEIGHT}) AS weight",
    )
    bit_sums = (
        f"sum(weight * (2 * getbit(hash, {bit}) - 1))"
        for bit in range(FINGERPRINT_BITS)
    )
    bit_exprs = ", ".join(
        f"if({bit_sum} > 0, 1L << {bit}, 0L)" for bit, bit_sum in enumerate(bit_sums)
    )
    fingerprint = expr(f"aggregate(array({bit_exprs}), 0L, (bits, bit) -> bits | bit)")
    terms_by_doc = terms.groupBy("doc_id", "variant")
    return terms_by_doc.agg(
        fingerprint.alias("fingerprint"), count_if("is_last").alias("copies")
    ).drop("variant")


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(fingerprint.bitwiseXOR(other)) / FINGERPRINT_BITS


def _build_block_tables(radius: int, num_blocks: int) -> list[dict]:
    """Build one table for each combination of ``num_blocks - radius`` leading blocks.

    Flipping up to ``radius`` bits leaves at least one combination unchanged. A pair is assigned to the table of the
    first blocks on which it matches, so each table also lists the earlier blocks that it skips.
    """
    masks = [sum(1 << bit for bit in bits) for bits in split_bit_blocks(num_blocks)]
    return [
        {
            "mask": signed(sum(masks[block] for block in leading)),
            "earlier": [
                signed(masks[block])
                for block in range(leading[-1])
                if block not in leading
            ],
        }
        for leading in combinations(range(num_blocks), num_blocks - radius)
    ]


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int = 6,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return each pair (``fingerprint``, ``other``) of distinct values within Hamming distance ``radius`` exactly once.

    The leading blocks are masked instead of permuted to the front, and a join replaces the sorted table. The defaults
    produce 20 tables with keys of about 32 bits, which suits billions of documents.
    """
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            "There must be more blocks than the radius has bits, and at most one per bit."
        )
    tables = constant(
        _build_block_tables(radius, num_blocks),
        "array<struct<mask: bigint, earlier: array<bigint>>>",
    )
    entries = staged(fingerprints.select("fingerprint").dropna().distinct()).select(
        "fingerprint", inline(tables)
    )
    lookups = entries.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS cell", "*", "true AS stored"
    )
    return find_pairs_within_radius(lookups, radius, max_cell_rows)


def with_neighbour_counts(
    fingerprinted: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Add ``n_neighbours``, the count of other rows within ``radius`` bits, to :func:`fingerprint_documents` output."""
    fingerprinted = staged(fingerprinted.drop("n_neighbours"))
    row_counts = staged(
        fingerprinted.groupBy("fingerprint").agg(F.sum("copies").alias("rows"))
    )
    symmetric_pairs = find_near_fingerprint_pairs(
        row_counts, radius, num_blocks
    ).selectExpr(
        "stack(2, fingerprint, other, other, fingerprint) AS (fingerprint, other)"
    )
    neighbours = skew_safe_join(
        symmetric_pairs, row_counts.withColumnRenamed("fingerprint", "other"), ["other"]
    )
    grouped = row_counts.unionByName(neighbours.drop("other")).groupBy("fingerprint")
    return skew_safe_join(
        fingerprinted,
        grouped.agg((F.sum("rows") - 1).alias("n_neighbours")),
        ["fingerprint"],
    )
