"""DuckDB reference SQL for testing the evaluation queries. Not optimised for scale."""

from leadlight.queries.models_sql import RANK_SUM_AUC, mid_rank_sql

CLASSIFIED_PREDICTIONS = """
SELECT model_name, lead_id, raw_score,
       if(link = 'logit', 1 / (1 + exp(-raw_score)), raw_score) AS score,
       (score > 0.5)::INT AS predicted, (intro_meeting IS TRUE)::INT AS meeting
FROM trial_predictions JOIN crm_leads ON id = lead_id WHERE isfinite(raw_score)
"""

CONFUSION_STATISTICS = f"""
WITH counts AS (
    SELECT model_name, positive_label,
           count(*) FILTER (predicted = positive_label AND meeting = positive_label) AS tp,
           count(*) FILTER (predicted = positive_label AND meeting != positive_label) AS fp,
           count(*) FILTER (predicted != positive_label AND meeting = positive_label) AS fn,
           count(*) FILTER (predicted != positive_label AND meeting != positive_label) AS tn,
           count(*) AS n
    FROM (SELECT *, unnest([0, 1]) AS positive_label FROM ({CLASSIFIED_PREDICTIONS})) GROUP BY ALL)
SELECT * EXCLUDE (n), (tp + tn) / n AS accuracy,
       greatest(tp + fn, tn + fp) / n AS no_information_rate,
       2 * (tp * tn - fn * fp) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0) AS kappa,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       (tp + fn) / n AS prevalence, tp / n AS detection_rate, (tp + fp) / n AS detection_prevalence,
       (sensitivity + specificity) / 2 AS balanced_accuracy
FROM counts
"""

_ROC_POINTS = f"""
SELECT DISTINCT model_name, dense_rank() OVER above AS point_no, raw_score AS cutoff,
       (sum(meeting) OVER above)::BIGINT AS tp, (sum(1 - meeting) OVER above)::BIGINT AS fp,
       sum(meeting) OVER whole AS positives, sum(1 - meeting) OVER whole AS negatives
FROM ({CLASSIFIED_PREDICTIONS})
WINDOW whole AS (PARTITION BY model_name),
       above AS (PARTITION BY model_name ORDER BY raw_score DESC)
"""

ROC_CURVES = f"""
WITH points AS ({_ROC_POINTS})
SELECT model_name, point_no, cutoff, tp, fp,
       tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (FROM points UNION SELECT model_name, 0, NULL, 0, 0, positives, negatives FROM points)
"""

BEST_CUTOFFS = f"""
SELECT model_name, cutoff, tp / positives AS tpr, fp / negatives AS fpr,
       tp + fp AS flagged_leads, tp / (tp + fp) AS meeting_rate
FROM ({_ROC_POINTS}) WHERE positives > 0 AND negatives > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY model_name ORDER BY tp * negatives - fp * positives DESC, cutoff DESC)
"""


def _auc_sql(predictions_sql: str) -> str:
    return f"""
    SELECT model_name, count(*) AS leads, sum(meeting)::BIGINT AS meetings, {RANK_SUM_AUC} AS auc
    FROM (SELECT *, {mid_rank_sql("raw_score", "model_name")} FROM ({predictions_sql})) GROUP BY ALL
    """


EXACT_MODEL_AUC = _auc_sql(CLASSIFIED_PREDICTIONS)

_COMMON_PREDICTIONS = f"""
FROM ({CLASSIFIED_PREDICTIONS})
QUALIFY count(*) OVER (PARTITION BY lead_id) = count(DISTINCT model_name) OVER ()
"""
MODEL_AUC_COMPARISON = f"""
SELECT model_name, own.leads, own.auc, coalesce(common.leads, 0) AS common_leads,
       common.auc AS common_auc,
       if(common.auc IS NULL, NULL, rank() OVER (ORDER BY common.auc DESC NULLS LAST))::INT AS place
FROM ({EXACT_MODEL_AUC}) own LEFT JOIN ({_auc_sql(_COMMON_PREDICTIONS)}) common USING (model_name)
"""

SCORE_DECILE_LIFT = f"""
WITH placed AS (
    SELECT model_name, meeting, avg(meeting) OVER whole AS rate, sum(meeting) OVER whole AS total,
           (10 * (row_number() OVER called - 1) // count(*) OVER whole + 1)::INT AS decile,
           sum(meeting) OVER called AS captured
    FROM ({CLASSIFIED_PREDICTIONS})
    WINDOW whole AS (PARTITION BY model_name),
           called AS (PARTITION BY model_name ORDER BY raw_score DESC, lead_id))
SELECT model_name, decile, count(*) AS leads, sum(meeting)::BIGINT AS meetings,
       avg(meeting) / nullif(max(rate), 0) AS lift,
       max(captured) / nullif(max(total), 0) AS captured_share
FROM placed GROUP BY ALL
"""
