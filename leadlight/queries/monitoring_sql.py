"""Unoptimised DuckDB SQL reference implementations of the monitoring queries, used in tests."""

from leadlight.queries.crm_sql import LIVE_CONTACTS, LIVE_OUTCOMES
from leadlight.queries.models_sql import NEW_LEADS, RANK_SUM_AUC, mid_rank_sql
from leadlight.queries.preparation_sql import unpivot_predictors_sql

VALID_SCORES = "FROM score_log WHERE lead_id IS NOT NULL AND score BETWEEN 0 AND 1"

CURRENT_SCORES = f"""
SELECT lead_id, score, batch_no {VALID_SCORES} QUALIFY id = max(id) OVER (PARTITION BY lead_id)
"""

COMPANY_ROLLUP = f"""
WITH contacts AS (
    SELECT lead_id, company, company_key, meeting, score,
           count(*) OVER (PARTITION BY company) AS uses
    FROM ({LIVE_CONTACTS}) JOIN crm_leads ON id = lead_id
    LEFT JOIN ({CURRENT_SCORES}) USING (lead_id) WHERE company_key IS NOT NULL)
SELECT company_key, first(company ORDER BY uses DESC, company) AS usual_name,
       count(DISTINCT company) AS spellings, count(*) AS leads, sum(meeting)::BIGINT AS meetings,
       max(score) AS best_score,
       first(lead_id ORDER BY score DESC, lead_id) FILTER (score IS NOT NULL) AS best_lead_id
FROM contacts GROUP BY company_key
"""

TOP_LEADS_BY_COUNTRY = f"""
SELECT lead_id, country,
       (row_number() OVER (PARTITION BY country ORDER BY score DESC, lead_id))::INT AS place, score
FROM ({LIVE_CONTACTS}) JOIN ({CURRENT_SCORES}) USING (lead_id)
WHERE meeting = 0 QUALIFY place <= 100
"""

LEADS_DUE_FOR_SCORING = f"""
SELECT lead_id, if(scores IS NULL, 'never_scored', 'touched_since') AS reason,
       last_scored, last_touched
FROM ({LIVE_OUTCOMES})
LEFT JOIN (SELECT lead_id, count(*) AS scores, max(created_at) AS last_scored {VALID_SCORES}
           GROUP BY lead_id) USING (lead_id)
LEFT JOIN (SELECT lead_id, max(created_date) AS last_touched FROM campaign_members
           GROUP BY lead_id) USING (lead_id)
WHERE scores IS NULL OR last_touched > coalesce(last_scored, '-infinity')
"""

RESCORE_CHANGES = f"""
SELECT id AS log_id, lead_id, batch_no, row_number() OVER history AS scoring_no, score,
       lag(score) OVER history AS previous_score,
       if((score > 0.5) = (previous_score > 0.5), 'none', if(score > 0.5, 'up', 'down')) AS crossed
{VALID_SCORES} WINDOW history AS (PARTITION BY lead_id ORDER BY id) QUALIFY scoring_no > 1
"""

SCORE_CALIBRATION = f"""
SELECT least(floor(10 * score), 9)::INT AS band, count(*) AS leads,
       sum(meeting)::BIGINT AS meetings, avg(score) AS mean_score, avg(meeting) AS meeting_rate,
       avg(pow(score - meeting, 2)) AS brier
FROM ({VALID_SCORES} QUALIFY id = min(id) OVER (PARTITION BY lead_id))
JOIN ({LIVE_OUTCOMES}) USING (lead_id) GROUP BY band
"""

LOGGED_AUC_BY_BATCH = f"""
SELECT batch_no, count(*) AS leads, sum(meeting)::BIGINT AS meetings, avg(score) AS mean_score,
       {RANK_SUM_AUC} AS auc
FROM (SELECT *, {mid_rank_sql("score", "batch_no")}
      FROM ({VALID_SCORES} QUALIFY id = max(id) OVER (PARTITION BY batch_no, lead_id))
      JOIN ({LIVE_OUTCOMES}) USING (lead_id))
WHERE batch_no IS NOT NULL GROUP BY batch_no
"""

_TRAINING_AND_NEW_LEADS = f"""
SELECT *, 0 AS is_new FROM training_leads UNION ALL BY NAME SELECT *, 1 AS is_new FROM ({NEW_LEADS})
"""
FEATURE_DRIFT = f"""
WITH bins AS (
    SELECT predictor, sum(is_new) AS new_leads, sum(1 - is_new) AS old_leads
    FROM ({unpivot_predictors_sql(_TRAINING_AND_NEW_LEADS)}) GROUP BY predictor, level, if(value > 10, 10, value)),
shares AS (
    SELECT *, new_leads / nullif(sum(new_leads) OVER (PARTITION BY predictor), 0) AS new_share,
           old_leads / nullif(sum(old_leads) OVER (PARTITION BY predictor), 0) AS old_share,
           if(new_share < 0.0001, 0.0001, new_share) AS f,
           if(old_share < 0.0001, 0.0001, old_share) AS t
    FROM bins)
SELECT predictor, count(*) AS bins, sum(if(old_leads = 0, new_leads, 0))::BIGINT AS unseen_leads,
       sum((f - t) * ln(f / t)) AS psi
FROM shares GROUP BY predictor
"""
