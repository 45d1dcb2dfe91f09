"""Tune the ensemble weights on labelled predictions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, from_json, lit, posexplode

from helixrisk.operators.ensemble import (
    DEFAULT_WEIGHTS,
    MODELS,
    PROBABILITIES,
    decision,
    weighted_score,
)
from helixrisk.operators.frames import coalesce_zero
from helixrisk.operators.metrics import (
    is_right,
    limited,
    log_loss,
    filter_labelled_predictions,
)
from helixrisk.staging import checkpoint_frame

GRID_COLUMNS = ("tenths_a", "tenths_b", "tenths_net")

# Line-search step sizes, evaluated in one pass. All are below 1 so that no weight reaches exactly 0 and gets stuck.
STEP_SIZES = (0.9999, 0.9, 0.5, 0.2, 0.05, 0.005)
RELATIVE_TOLERANCE = 1e-6
MAX_ITERATIONS = 60

_AXES = range(len(MODELS))
_AXIS_PAIRS = list(combinations_with_replacement(_AXES, 2))


def evaluate_weight_grid(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, log loss and changed decisions for all 66 weight combinations in steps of 0.1, in one pass."""
    # Encode each combination as 11 * tenths_a + tenths_b to keep the grouping key a single integer.
    codes_expr = f"explode(array({', '.join(str(11 * a + b) for a in range(11) for b in range(11 - a))})) AS code"
    tenths_exprs = (
        "int(code div 11)",
        "(code % 11)",
        "int(10 - code div 11 - code % 11)",
    )
    metrics = (
        filter_labelled_predictions(predictions)
        .selectExpr("*", codes_expr)
        .withColumn("score", weighted_score([f"{expr} / 10" for expr in tenths_exprs]))
        .groupBy("code")
        .agg(
            count("*").alias("n_rows"),
            avg(is_right("score", "true_label")).alias("accuracy"),
            avg(log_loss("score", "true_label")).alias("log_loss"),
            count_if(decision("score") != col("weighted_pred")).alias("n_changed"),
        )
    )
    grid = predictions.sparkSession.range(0, 1, 1, 1).selectExpr(codes_expr)
    return grid.join(metrics, "code", "left").select(
        *(
            F.expr(expr).alias(name)
            for expr, name in zip(tenths_exprs, GRID_COLUMNS, strict=True)
        ),
        coalesce_zero("n_rows"),
        "accuracy",
        "log_loss",
        coalesce_zero("n_changed"),
    )


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss, gradient and Hessian (``curvature``) at a given weight vector."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    def is_optimal(self) -> bool:
        """Check convergence with the Frank-Wolfe gap, which bounds the remaining improvement as the loss is convex."""
        return (
            self.gradient @ self.weights - self.gradient.min()
            <= RELATIVE_TOLERANCE * self.loss
        )


def _evaluate_loss(
    rows: DataFrame, candidates: Sequence[np.ndarray]
) -> list[_LossEvaluation]:
    """Evaluate the loss and its derivatives for several weight vectors in one aggregation."""
    gradient_sql = ", ".join(f"avg(slope * {name})" for name in PROBABILITIES)
    hessian_sql = ", ".join(
        f"avg(slope * slope * {PROBABILITIES[i]} * {PROBABILITIES[j]})"
        for i, j in _AXIS_PAIRS
    )
    weight_vectors = from_json(
        lit(json.dumps(np.array(candidates).tolist())), "array<array<double>>"
    )
    aggregated = (
        rows.select("*", posexplode(weight_vectors).alias("candidate", "weights"))
        .withColumn("score", weighted_score([f"weights[{axis}]" for axis in _AXES]))
        .withColumn(
            "slope",
            F.expr(
                f"if(score = {limited.sql('score')}, 1 / (1 - true_label - score), 0)"
            ),
        )
        .groupBy("candidate")
        .agg(
            avg(log_loss("score", "true_label")).alias("loss"),
            F.expr(f"array({gradient_sql}) AS gradient"),
            F.expr(f"array({hessian_sql}) AS curvature"),
        )
    )
    evaluations = []
    for row in aggregated.collect():
        hessian = np.zeros((len(_AXES), len(_AXES)))
        for (i, j), value in zip(_AXIS_PAIRS, row.curvature, strict=True):
            hessian[i, j] = hessian[j, i] = value
        evaluations.append(
            _LossEvaluation(
                candidates[row.candidate], row.loss, np.array(row.gradient), hessian
            )
        )
    return evaluations


def _solve_newton_subproblem(evaluation: _LossEvaluation) -> np.ndarray:
    """Return the weights that minimise the quadratic approximation of the loss, checking every face of the simplex."""
    hessian = evaluation.curvature + 1e-9 * np.eye(len(_AXES))
    linear_term = hessian @ evaluation.weights - evaluation.gradient
    candidates = []
    for face in (
        list(face) for size in _AXES for face in combinations(_AXES, size + 1)
    ):
        kkt_matrix = np.pad(hessian[np.ix_(face, face)], (0, 1), constant_values=1.0)
        kkt_matrix[-1, -1] = 0.0
        solution = np.linalg.lstsq(kkt_matrix, np.append(linear_term[face], 1.0))[0][
            :-1
        ]
        weights = np.zeros(len(_AXES))
        weights[face] = solution.clip(min=1e-12)
        candidates.append(weights / weights.sum())
    return min(candidates, key=lambda w: w @ hessian @ w / 2 - linear_term @ w)


def fit_weights(predictions: DataFrame) -> DataFrame:
    """Return one row with the non-negative weights, summing to 1, that minimise the ensemble's log loss.

    Uses a damped Newton method that converges in a few passes. Each pass collects ten values per candidate to the
    driver, regardless of table size.
    """
    labelled = checkpoint_frame(
        filter_labelled_predictions(predictions).select("true_label", *PROBABILITIES)
    )
    initial = best = next(
        iter(_evaluate_loss(labelled, [np.array(DEFAULT_WEIGHTS)])), None
    )
    for _ in range(MAX_ITERATIONS):
        if best is None or best.is_optimal():
            break
        direction = _solve_newton_subproblem(best) - best.weights
        candidate = min(
            _evaluate_loss(
                labelled, [best.weights + step * direction for step in STEP_SIZES]
            ),
            key=lambda x: x.loss,
        )
        if candidate.loss >= best.loss:
            break
        best = candidate

    columns = [*(f"w_{model}" for model in MODELS), "log_loss", "default_log_loss"]
    values = (
        [*best.weights.tolist(), best.loss, initial.loss]
        if best
        else [None] * len(columns)
    )
    return labelled.agg(
        count("*").alias("n_rows"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in zip(columns, values, strict=True)
        ),
    )
