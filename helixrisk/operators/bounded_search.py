"""Top-k retrieval for questions with many terms, using score upper bounds to prune records.

Implements block-max MaxScore (Turtle and Flood, 1995; Ding and Suel, 2011) for all questions at once:

1. The records in a scope that contain a term form a *posting list*, one per predicted class, sorted by probability.
   Each list is split into *blocks* that double in size, so a few dozen rows summarise a list of any length.
2. Each question orders its fields from rarest to most common. A record is retrieved through the rarest field it
   matches, so a list's bound only needs the points of its own field and of more common fields. Those points plus the
   block's highest probability bound the score of any record retrieved through it, which gives long lists low bounds.
3. Blocks are scanned in descending order of bound, in batches of increasing size. After each batch, blocks that cannot
   improve the question's current top k are pruned.

The result is exact. A question scans at most ``growth`` times the number of records in the blocks whose bound reaches
its final top-k threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bitwise_not,
    col,
    count,
    desc,
    expr,
    least,
    length,
    row_number,
    struct,
)

from helixrisk.operators.joins import skew_safe_join
from helixrisk.operators.ranking import top_n_per_key, with_row_number
from helixrisk.staging import staged

TERM_KEY = ["scope", "field", "term"]

_LIST_KEY = [*TERM_KEY, "weighted_pred"]
_BLOCK_KEY = [*_LIST_KEY, "block"]


@dataclass(frozen=True)
class SearchBatchSettings:
    """Batch sizing for the search, which does not affect the result.

    Each question scans about ``first`` records initially, and the scan depth is multiplied by ``growth`` per batch.
    """

    first: int = 32
    growth: int = 8

    def __post_init__(self) -> None:
        if self.first < 1 or self.growth < 2:
            raise ValueError(
                "The first wave must read a record, and each later one at least twice as many."
            )


def ranking_key(score_col: str) -> Column:
    """Return a sort key where greater is better: higher score first, with ties going to the earlier prediction."""
    return struct(
        col(score_col).alias("score"), bitwise_not("prediction_no").alias("earliness")
    )


def assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign each posting a ``block`` within its list: the top two share one, then the next four, and so on."""
    ranked = with_row_number(
        postings, _LIST_KEY, [desc("prior"), "prediction_no"], "position"
    )
    return ranked.withColumn("block", length(F.bin(col("position") + 1))).drop(
        "position"
    )


def compute_block_bounds(
    query_terms: DataFrame, block_postings: DataFrame
) -> DataFrame:
    """Return the upper ``bound`` on the ranking key and the number of postings ``ahead``, per question and block.

    Each question gets one row per term and block, rather than one per record.
    """
    blocks = block_postings.groupBy(_BLOCK_KEY).agg(
        count("*").alias("size"),
        F.max(ranking_key("prior")).alias("head"),
        F.max("additive_points").alias("most_added"),
    )
    # Most fields have one term per record, so their lists share a scoring slot. Each additive term gets its own slot.
    slot_key = ["field", expr("if(is_additive, term, '')")]
    slot_window = Window.partitionBy("question_id", "weighted_pred", *slot_key)
    frequency_window = Window.partitionBy("question_id", "weighted_pred").orderBy(
        desc("slot_size"), "points", *slot_key
    )
    bound_window = Window.partitionBy("question_id").orderBy(desc("bound"), *_BLOCK_KEY)

    def cumulative_points(condition: str) -> Column:
        return F.sum(expr(f"if(opens_slot AND {condition}, points, 0)")).over(
            frequency_window
        )

    favoured_bonus = array_contains("favoured", col("weighted_pred")).cast("int")
    max_points = (
        cumulative_points("NOT is_additive")
        + least(cumulative_points("is_additive"), "most_added")
        + favoured_bonus
    )
    return (
        skew_safe_join(query_terms, blocks, TERM_KEY)
        .repartition("question_id")
        .withColumn("slot_size", F.sum("size").over(slot_window))
        .withColumn(
            "opens_slot", row_number().over(slot_window.orderBy("term", "block")) == 1
        )
        .withColumn(
            "bound", col("head").withField("score", max_points + col("head.score"))
        )
        .withColumn("ahead", F.sum("size").over(bound_window) - col("size"))
        .select("question_id", *_BLOCK_KEY, "bound", "ahead")
    )


def search_posting_lists(
    query_terms: DataFrame,
    postings: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    limit: int,
    batch_settings: SearchBatchSettings,
) -> DataFrame:
    """Return candidates scored by ``score_fn``, guaranteed to include each question's top ``limit`` records.

    ``query_terms`` has ``question_id``, the :data:`TERM_KEY` columns, the term's ``points``, an ``is_additive`` flag
    and the ``favoured`` predicted classes. ``postings`` has one row per term and record, with ``row_id``,
    ``prediction_no``, ``weighted_pred``, the base score ``prior`` and the record's maximum ``additive_points``.
    ``score_fn`` takes (``question_id``, ``row_id``) pairs and must add at least ``score`` and ``prediction_no``.
    """
    block_postings = staged(assign_blocks(postings))
    pending_blocks = staged(compute_block_bounds(query_terms, block_postings))
    scan_depth = batch_settings.first
    scored = None
    while True:
        batch_postings = skew_safe_join(
            pending_blocks.filter(col("ahead") < scan_depth), block_postings, _BLOCK_KEY
        )
        pairs = batch_postings.select("question_id", "row_id").distinct()
        if scored is None:
            scored = staged(score_fn(pairs))
        else:
            scored = scored.union(
                staged(score_fn(pairs.join(scored, pairs.columns, "left_anti")))
            )
        kth_records = top_n_per_key(
            scored, ["question_id"], [ranking_key("score").desc()], limit
        ).filter(col("rank") == limit)
        thresholds = kth_records.select(
            "question_id", ranking_key("score").alias("bar")
        )
        remaining_blocks = pending_blocks.filter(col("ahead") >= scan_depth).join(
            thresholds, "question_id", "left"
        )
        pending_blocks = staged(
            remaining_blocks.filter("bar IS NULL OR bound > bar").drop("bar")
        )
        if pending_blocks.isEmpty():
            return scored
        scan_depth *= batch_settings.growth
