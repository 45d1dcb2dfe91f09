"""Reference DuckDB SQL for the exact metric queries, written for readability rather than performance."""

from helixrisk.queries.release_sql import ENSEMBLE_PREDICTIONS, FINALIZE_PAYLOAD

_CLIPPED_SCORE = "least(greatest(score, 0.000001::DOUBLE), 0.999999::DOUBLE)"
ACCURACY = "avg(((score >= 0.5)::INT = true_label)::INT)"
LOG_LOSS = f"avg(CASE true_label WHEN 1 THEN -ln({_CLIPPED_SCORE}) WHEN 0 THEN -ln(1 - {_CLIPPED_SCORE}) END)"

MODEL_SCORES = f"""
    SELECT *, unnest(['tree_a', 'tree_b', 'net', 'ensemble']) AS model,
           unnest([p_tree_a, p_tree_b, p_net, weighted_prob]) AS score
    FROM ({ENSEMBLE_PREDICTIONS})"""
LABELLED_PREDICTIONS = f"FROM ({ENSEMBLE_PREDICTIONS}) WHERE true_label IS NOT NULL"


def _metrics_sql(group_keys: str) -> str:
    """Build the per-group metrics query. AUC uses the Mann-Whitney U statistic, with mean ranks for ties."""
    return f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
               + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2
                      AS mean_rank
        FROM ({MODEL_SCORES}) WHERE true_label IS NOT NULL)
    SELECT {group_keys}, count(*) AS n_rows, count(*) FILTER (true_label = 1) AS n_positive,
           (sum(mean_rank * true_label) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * (n_rows - n_positive), 0) AS auc,
           {ACCURACY} AS accuracy, {LOG_LOSS} AS log_loss
    FROM ranked GROUP BY {group_keys}"""


MODEL_METRICS = _metrics_sql("model")
MODEL_METRICS_BY_GENE = _metrics_sql("gene, model")

ENSEMBLE_THRESHOLD_CURVE = f"""
    WITH points AS (
        SELECT DISTINCT dense_rank() OVER downwards AS position, weighted_prob AS threshold,
               (sum(true_label) OVER downwards)::BIGINT AS true_positives,
               (sum(1 - true_label) OVER downwards)::BIGINT AS false_positives
        FROM ({LABELLED_PREDICTIONS}) WINDOW downwards AS (ORDER BY weighted_prob DESC))
    SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS recall,
           false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
           true_positives / (true_positives + false_positives) AS precision
    FROM points"""

MODEL_AGREEMENT = f"""
    SELECT y_tree_a, y_tree_b, y_net, weighted_pred, majority_pred, count(*) AS n_rows,
           count(DISTINCT row_id) AS n_pairs,
           count(true_label) AS n_labelled, count(*) FILTER (true_label = 1) AS n_toxic,
           sum(true_label) / count(true_label) AS toxic_rate, avg(weighted_prob) AS mean_weighted_prob
    FROM ({ENSEMBLE_PREDICTIONS}) GROUP BY ALL"""

ENSEMBLE_WEIGHT_SEARCH = f"""
    WITH by_a AS (SELECT *, unnest(range(11))::INT AS tenths_a FROM ({LABELLED_PREDICTIONS})),
    by_b AS (SELECT *, unnest(range(11 - tenths_a))::INT AS tenths_b FROM by_a),
    weighed AS (SELECT *, 10 - tenths_a - tenths_b AS tenths_net,
                       p_tree_a * (tenths_a / 10) + p_tree_b * (tenths_b / 10) + p_net * (tenths_net / 10) AS score
                FROM by_b)
    SELECT tenths_a, tenths_b, tenths_net, count(*) AS n_rows, {ACCURACY} AS accuracy, {LOG_LOSS} AS log_loss,
           count(*) FILTER ((score >= 0.5)::INT <> weighted_pred) AS n_changed
    FROM weighed GROUP BY ALL"""

# The isotonic regression fit is the slope of the lower convex hull of the cumulative counts.
# The recursive CTE finds one hull vertex per iteration.
ENSEMBLE_CALIBRATION = f"""
    WITH RECURSIVE totals AS (
        SELECT DISTINCT weighted_prob AS score, count(*) OVER rising AS n, sum(true_label) OVER rising AS toxic
        FROM ({LABELLED_PREDICTIONS}) WINDOW rising AS (ORDER BY weighted_prob)),
    hull(n, toxic, slope) AS (
        SELECT 0::BIGINT, 0::HUGEINT, NULL::DOUBLE
        UNION ALL
        SELECT t.n, t.toxic, (t.toxic - h.toxic) / (t.n - h.n) AS rise FROM hull h JOIN totals t ON t.n > h.n
        QUALIFY row_number() OVER (ORDER BY rise, t.n DESC) = 1),
    fit AS (SELECT score, slope AS rate FROM totals ASOF JOIN hull ON totals.n <= hull.n)
    SELECT row_id, prediction_no, gene, drug_name, weighted_prob,
           coalesce(a.rate + (b.rate - a.rate) * (weighted_prob - a.score) / (b.score - a.score), a.rate, b.rate)
               AS calibrated_prob
    FROM ({FINALIZE_PAYLOAD}) ASOF LEFT JOIN fit a ON weighted_prob >= a.score
    ASOF LEFT JOIN fit b ON weighted_prob < b.score"""
