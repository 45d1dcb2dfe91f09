"""Reference DuckDB SQL for the expected final output of the streaming jobs, computed over the full input tables."""

from helixrisk.queries.genomes_sql import FIRST_MENTIONS
from helixrisk.queries.literature_sql import PUBLICATION_CACHE
from helixrisk.queries.metrics_sql import ACCURACY, LOG_LOSS, MODEL_SCORES
from helixrisk.queries.release_sql import (
    ENSEMBLE_PREDICTIONS,
    FINALIZE_PAYLOAD,
    PAIR_LITERATURE,
)
from helixrisk.queries.text_sql import utc_day

_PREDICTION_DAYS = (
    f"SELECT prediction_no, {utc_day('scored_at')} AS day FROM scored_predictions"
)

STREAM_BEST_PREDICTION = f"""
    SELECT row_id, prediction_no, gene, drug_name, weighted_prob, weighted_pred, majority_pred,
           count(*) OVER (PARTITION BY row_id) AS n_predictions, max(day) OVER (PARTITION BY row_id) AS last_scored_day
    FROM ({ENSEMBLE_PREDICTIONS}) JOIN ({_PREDICTION_DAYS}) USING (prediction_no)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY weighted_prob DESC, prediction_no) = 1"""

STREAM_DAILY_MODEL_METRICS = f"""
    SELECT day, model, count(*) AS n_rows, avg(score) AS mean_score, avg((score >= 0.5)::INT) AS toxic_share,
           count(true_label) AS n_labelled, {ACCURACY} AS accuracy, {LOG_LOSS} AS log_loss
    FROM ({MODEL_SCORES}) JOIN ({_PREDICTION_DAYS}) USING (prediction_no) GROUP BY ALL"""

STREAM_PAIR_LITERATURE = PAIR_LITERATURE
STREAM_LITERATURE_CACHE = PUBLICATION_CACHE
STREAM_VCF_SIGNALS = FIRST_MENTIONS

STREAM_TOXIC_ALERTS = f"""
    SELECT DISTINCT upload_id, row_id, gene, drug_name, weighted_prob
    FROM ({FIRST_MENTIONS})
    JOIN (SELECT *, unnest(['variant', 'allele']) AS kind, unnest([upper(variant_haplotypes), upper(alleles)]) AS token
          FROM ({FINALIZE_PAYLOAD}) WHERE weighted_pred = 1) USING (kind, token)"""
