"""Skew-tolerant joins, for data where a single key may account for a third of the left side's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

from helixrisk.operators.frames import unique_column_name

MAX_BROADCAST_BYTES = 64 << 20
STREAM_SALTS = 32


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive execution can always split hot keys. A small ``lookup`` is still broadcast.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step relies on the
    join's partitioning. An aggregated lookup violates the first condition and a downstream ``distinct`` the second.
    Adding a hash of the keys to the join key, and dropping it afterwards, satisfies both.
    """
    hash_col = unique_column_name("_tag", rows, lookup)
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn(hash_col, key_hash)
        .join(lookup.withColumn(hash_col, key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def join_stream(
    stream_df: DataFrame,
    static_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join a stream to a static table. Intended for stateful streams, which run without adaptive execution.

    The table is broadcast if its uncompressed size is at most ``max_broadcast_bytes``. Otherwise each key is salted
    across :data:`STREAM_SALTS` tasks.
    """
    (size_bytes,) = static_df.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()
    if size_bytes <= max_broadcast_bytes:
        return stream_df.join(broadcast(static_df), list(keys))
    salted = stream_df.withColumn(
        "_salt", pmod(F.hash(*stream_df.columns), lit(STREAM_SALTS))
    )
    replicated = static_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")
