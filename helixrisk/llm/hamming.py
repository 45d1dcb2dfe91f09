"""Hash table lookup and Hamming distance verification for 64-bit fingerprints, using only DataFrame functions.

Each table buckets fingerprints into *cells* by a subset of their bits. Near duplicates concentrate in a few cells,
where an all-pairs comparison would be quadratic. Oversized cells are therefore indexed recursively: their remaining
bits are split round-robin into ``radius + 1`` parts, and two fingerprints within the radius must match on at least one
part. No pair is missed at any depth.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string

from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged

FINGERPRINT_BITS = 64
MAX_CELL_ROWS = 1024


def signed(bits: int) -> int:
    """Convert an unsigned 64-bit pattern to the signed long that Spark stores."""
    return bits - (1 << FINGERPRINT_BITS) if bits >> (FINGERPRINT_BITS - 1) else bits


def split_bit_blocks(num_blocks: int) -> list[range]:
    """Split the bit positions into ``num_blocks`` contiguous ranges of near-equal length."""
    return [
        range(
            FINGERPRINT_BITS * block // num_blocks,
            FINGERPRINT_BITS * (block + 1) // num_blocks,
        )
        for block in range(num_blocks)
    ]


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return format_string("%016x", fingerprint)


def _find_oversized_cells(
    lookups: DataFrame, radius: int, max_cell_rows: int
) -> DataFrame:
    """Return cells that store too many fingerprints, each with ``parts``, the masks that split its remaining bits."""
    free_bits = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(mask, bit) = 0)"
    )
    part_bits = f"filter({free_bits}, (bit, nth) -> nth % {radius + 1} = part)"
    parts = f"transform(sequence(0, {radius}), part -> aggregate({part_bits}, 0L, (bits, bit) -> bits | (1L << bit)))"
    sizes = lookups.filter("stored").groupBy("cell", "mask").count()
    # A cell with more than 2^radius distinct fingerprints has more than `radius` free bits, so no part is empty.
    return sizes.filter(col("count") > max(max_cell_rows, 1 << radius)).selectExpr(
        "cell", f"{parts} AS parts"
    )


def _subdivide_cells(lookups: DataFrame) -> DataFrame:
    return lookups.selectExpr("*", "posexplode(parts) AS (nth, part)").selectExpr(
        "xxhash64(cell, nth, fingerprint & part) AS cell",
        "mask | part AS mask",
        "concat(earlier, slice(parts, 1, nth)) AS earlier",
        "stored",
        "fingerprint",
    )


def _join_and_verify_pairs(lookups: DataFrame, radius: int) -> DataFrame:
    stored_df = lookups.filter("stored").selectExpr("cell", "fingerprint AS other")
    return (
        lookups.join(stored_df, "cell")
        .filter(
            f"bit_count(fingerprint ^ other) <= {radius} AND (NOT stored OR other < fingerprint)"
        )
        .filter("forall(earlier, bits -> (fingerprint ^ other) & bits != 0)")
        .select("fingerprint", "other")
    )


def find_pairs_within_radius(
    lookups: DataFrame, radius: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return pairs (``fingerprint``, ``other``) that share a cell and differ in at most ``radius`` bits, once per cell.

    Each row of ``lookups`` maps a distinct ``fingerprint`` to a ``cell`` keyed on the bits in ``mask``. The fingerprint
    is either ``stored`` in that cell or only probes it. Pairs that match on any mask in ``earlier`` are skipped,
    because another table covers them.
    """
    pair_dfs = []
    while not (
        oversized_cells := staged(_find_oversized_cells(lookups, radius, max_cell_rows))
    ).isEmpty():
        with_parts = skew_safe_join(lookups, oversized_cells, ["cell"], "left")
        pair_dfs.append(
            _join_and_verify_pairs(with_parts.filter("parts IS NULL"), radius)
        )
        lookups = staged(_subdivide_cells(with_parts))
    return reduce(
        lambda acc, df: acc.union(df), pair_dfs, _join_and_verify_pairs(lookups, radius)
    )
