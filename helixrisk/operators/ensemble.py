"""Validate the three models' scores and combine them into an ensemble prediction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, bitwise_not, col, desc, expr, struct

from helixrisk.functions.expressions import column_function, quoted
from helixrisk.functions.identifiers import pair_id
from helixrisk.functions.text import clean, is_blank, number, zero_or_one
from helixrisk.operators.frames import (
    first_that_holds,
    filter_without_pushdown,
    rename_conflicting_columns,
    unique_column_name,
    with_text_columns,
)
from helixrisk.operators.ranking import first_per_key

Weights = tuple[float, float, float]

MODELS = ("tree_a", "tree_b", "net")
PROBABILITIES = tuple(f"p_{model}" for model in MODELS)
VOTES = tuple(f"y_{model}" for model in MODELS)
# Ensemble weight of each model, and the minimum score at which a pair is classified as toxic.
DEFAULT_WEIGHTS: Weights = (0.4, 0.3, 0.3)
THRESHOLD = 0.5

DECISION_COLUMNS = ("weighted_prob", "weighted_pred", "majority_pred")
SCORE_COLUMNS = ("true_label", *PROBABILITIES, *VOTES, *DECISION_COLUMNS)

_VOTE_COUNT = " + ".join(VOTES)


@column_function
def weighted_score(weights: Sequence[float | str]) -> str:
    """Return the weighted sum of the probabilities, added left to right. The weights are not normalised."""
    weight_exprs = (
        weight if isinstance(weight, str) else f"{float(weight)!r}D"
        for weight in weights
    )
    return (
        "("
        + " + ".join(
            f"{name} * ({weight_expr})"
            for name, weight_expr in zip(PROBABILITIES, weight_exprs, strict=True)
        )
        + ")"
    )


@column_function
def decision(score: str) -> str:
    """Return 1 (toxic) if the score is at least :data:`THRESHOLD`, else 0."""
    return f"int({score} >= {THRESHOLD}D)"


def with_ensemble(scores: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Add the weighted probability, its predicted class and the two-of-three majority vote to parsed scores."""
    return scores.withColumns(
        {
            "weighted_prob": weighted_score(weights),
            "weighted_pred": decision(weighted_score.sql(weights)),
            "majority_pred": expr(f"int({_VOTE_COUNT} >= 2)"),
        }
    )


def _validate_scores(delivered: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Add temporary columns for the parsed scores and rejection ``reason``; return the result and the name mapping."""
    temp_columns = {
        name: unique_column_name(f"_{name}", delivered)
        for name in (*PROBABILITIES, *VOTES, "reason")
    }
    reason = first_that_holds(
        {
            "gene_blank": is_blank.sql("gene"),
            "drug_blank": is_blank.sql("drug_name"),
            "bad_probability": " OR ".join(
                f"({temp_columns[name]} BETWEEN 0 AND 1) IS NOT TRUE"
                for name in PROBABILITIES
            ),
            "bad_vote": " OR ".join(f"{temp_columns[name]} IS NULL" for name in VOTES),
        }
    )
    probability_exprs = (
        f"{number.sql(name)} AS {temp_columns[name]}" for name in PROBABILITIES
    )
    vote_exprs = (f"{zero_or_one.sql(name)} AS {temp_columns[name]}" for name in VOTES)
    return (
        delivered.selectExpr("*", *probability_exprs, *vote_exprs).withColumn(
            temp_columns["reason"], reason
        ),
        temp_columns,
    )


def valid_predictions(
    delivered: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the valid input rows with cleaned names, a pair id, parsed scores and the ensemble predictions.

    Input votes are preserved even when they contradict their probability. All other columns are passed through; any
    that conflicts with one of :data:`DECISION_COLUMNS` gets the suffix ``_delivered``.
    """
    prepared = with_text_columns(
        rename_conflicting_columns(delivered, DECISION_COLUMNS),
        ["row_id", "true_label"],
    )
    validated, temp_columns = _validate_scores(prepared)
    parsed = filter_without_pushdown(
        validated, f"{temp_columns['reason']} IS NULL"
    ).selectExpr(
        *(
            quoted(name)
            for name in prepared.columns
            if name.lower() not in ("gene", "drug_name", *SCORE_COLUMNS)
        ),
        *(f"{clean.sql(name)} AS {name}" for name in ("gene", "drug_name")),
        f"{zero_or_one.sql('true_label')} AS true_label",
        *(f"{temp_columns[name]} AS {name}" for name in (*PROBABILITIES, *VOTES)),
    )
    return with_ensemble(
        parsed.withColumn("row_id", pair_id("gene", "drug_name", "row_id")), weights
    )


def invalid_predictions(delivered: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`valid_predictions`, unchanged, with a ``reason`` column."""
    renamed = rename_conflicting_columns(delivered, ["reason"])
    validated, temp_columns = _validate_scores(renamed)
    invalid = filter_without_pushdown(
        validated, f"{temp_columns['reason']} IS NOT NULL"
    )
    return invalid.selectExpr(
        *map(quoted, renamed.columns), f"{temp_columns['reason']} AS reason"
    )


def prediction_rank_order() -> list[Column]:
    """Return the sort order for ranking predictions: highest probability first, with ties broken by source order."""
    return [desc("weighted_prob"), asc("prediction_no")]


def strength() -> Column:
    """Return a ``max_by`` ordering key that selects the row ranked first by :func:`prediction_rank_order`."""
    return struct(col("weighted_prob"), bitwise_not("prediction_no").alias("earliness"))


def best_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate valid predictions, keeping the top-ranked one for each pair."""
    return first_per_key(predictions, ["row_id"], prediction_rank_order())
