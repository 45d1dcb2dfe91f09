"""Stateful streaming aggregation of each pair's ordered literature IDs and highest-scoring evidence row.

The state is a partial aggregate: the pair's row count, its best row and the earliest mention of each ID. A single
evidence row is also a partial aggregate, and merging is associative and commutative, so arrival order does not matter.
Each task pre-aggregates its input to mitigate skew: a hot key that makes up a third of a batch reaches the state store
as only a few partial aggregates. A batch reads and writes state only for the pairs it contains.

A *sort key* is a fixed-width string whose lexicographic order matches the order of the numbers it encodes. A *mention*
is a sort key followed by an ID.
"""

from collections.abc import Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    flatten,
    from_json,
    inline,
    negate,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from helixrisk.functions.identifiers import NO_IDS_PLACEHOLDER, strict_ids
from helixrisk.operators.evidence import evidence_score
from helixrisk.operators.frames import rechunk_batches
from helixrisk.operators.literature import best_evidence_columns, get_id_columns

ROWS_PER_MERGE = 10_000

# ``best`` is the row with the lowest ``weakness`` (negated score) as JSON. Ties go to the lowest ``place`` (sort key).
_PARTIAL_AGGREGATE_SCHEMA = (
    "n_rows bigint, weakness double, place string, best string, mentions array<string>"
)
_OUTPUT_SCHEMA = "row_id string, n_rows bigint, pmids string, best string"
_ROW_SORT_KEY = "lpad(hex(evidence_no ^ shiftleft(1L, 63)), 16, '0')"
_ID_OFFSET = 4 + 16 + 8


def _extract_id_mentions(evidence_df: DataFrame) -> Column:
    """Return a row's IDs, each prefixed with a sort key that orders by column, then row, then position in the value."""
    column_exprs = (
        f"transform({strict_ids.sql(f'string({name})')},"
        f" (pmid, at) -> concat('{column_index:04X}', ifnull({_ROW_SORT_KEY}, space(16)), lpad(hex(at), 8, '0'), pmid))"
        for column_index, name in enumerate(get_id_columns(evidence_df))
    )
    return flatten(array_compact(array(list(map(expr, column_exprs)))))


def _merged(partials: pa.Table) -> pa.Table:
    """Merge partial aggregates into one row per pair."""
    ranked = partials.drop_columns("mentions").sort_by(
        [("weakness", "ascending"), ("place", "ascending")]
    )
    aggregations = [
        ("n_rows", "sum"),
        *((name, "first") for name in ("weakness", "place", "best")),
    ]
    pairs = (
        ranked.group_by("row_id", use_threads=False)
        .aggregate(aggregations)
        .rename_columns(ranked.column_names)
    )

    mentions = pc.list_flatten(partials["mentions"])
    parent_indices = pc.list_parent_indices(partials["mentions"])
    pmids = pc.utf8_slice_codeunits(mentions, _ID_OFFSET)
    exploded = pa.table(
        {
            "row_id": partials["row_id"].take(parent_indices),
            "pmid": pmids,
            "mention": mentions,
        }
    )
    earliest_mentions = exploded.group_by(
        ["row_id", "pmid"], use_threads=False
    ).aggregate([("mention", "min")])
    mention_lists = earliest_mentions.group_by("row_id", use_threads=False).aggregate(
        [("mention_min", "list")]
    )
    list_indices = pc.index_in(pairs["row_id"], mention_lists["row_id"])
    return pairs.append_column(
        "mentions", mention_lists["mention_min_list"].take(list_indices)
    )


def preaggregate_pairs(
    evidence_df: DataFrame, rows_per_merge: int = ROWS_PER_MERGE
) -> DataFrame:
    """Pre-aggregate resolved evidence by pair within each chunk of ``rows_per_merge`` rows, without a shuffle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, rows_per_merge):
            yield from _merged(chunk).to_batches()

    partials_df = evidence_df.select(
        "row_id",
        expr("1L AS n_rows"),
        negate(evidence_score()).alias("weakness"),
        expr(f"ifnull({_ROW_SORT_KEY}, '') AS place"),
        to_json(struct(best_evidence_columns(evidence_df))).alias("best"),
        _extract_id_mentions(evidence_df).alias("mentions"),
    )
    return partials_df.mapInArrow(
        aggregate_partition, f"row_id string, {_PARTIAL_AGGREGATE_SCHEMA}"
    )


def _update_pair_state(
    key: tuple[str], arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a pair's new partial aggregates into its state and emit the updated row."""
    previous_state = [state.get] if state.exists else []
    n_rows, best, earliest_mentions = 0, None, {}
    for row_count, *candidate, mentions in chain(
        previous_state, (partial for pdf in arrived for _, *partial in pdf.to_numpy())
    ):
        n_rows = n_rows + row_count
        best = min(best or candidate, candidate)
        for mention in () if mentions is None else mentions:
            pmid = mention[_ID_OFFSET:]
            earliest_mentions[pmid] = min(mention, earliest_mentions.get(pmid, mention))
    state.update((n_rows, *best, list(earliest_mentions.values())))
    pmids = (
        ",".join(sorted(earliest_mentions, key=earliest_mentions.get))
        or NO_IDS_PLACEHOLDER
    )
    yield pd.DataFrame(
        {"row_id": key, "n_rows": [n_rows], "pmids": [pmids], "best": best[-1:]}
    )


def track_pair_updates(evidence_df: DataFrame) -> DataFrame:
    """Aggregate a stream of resolved evidence, emitting an updated row for each pair in a micro-batch.

    The output has ``row_id``, ``n_rows``, ``pmids``, and the number, ID, title and year of the pair's best row.
    """
    by_pair = preaggregate_pairs(evidence_df).groupBy("row_id")
    updates_df = by_pair.applyInPandasWithState(
        _update_pair_state,
        _OUTPUT_SCHEMA,
        _PARTIAL_AGGREGATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    best = from_json(
        "best", evidence_df.select(best_evidence_columns(evidence_df)).schema
    )
    return updates_df.select("row_id", "n_rows", "pmids", inline(array(best)))
