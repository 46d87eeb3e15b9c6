"""Full-table DuckDB SQL queries giving each stream's expected final output, used in tests."""

from leadlight.queries.crm_sql import COMPANY_ATTRIBUTES, LIVE_CONTACTS, TOUCH_SUMMARY
from leadlight.queries.models_sql import FEED_RECORDS, TRAIN_LEADS, bayes_ctes_sql
from leadlight.queries.scoring_sql import REPLY_SCORES

FEED_RECORD_SCORES = f"""
{bayes_ctes_sql(TRAIN_LEADS, FEED_RECORDS, key="feed_id")}
SELECT feed_id, lead_id, fetched_at, score FROM scores
"""

LATEST_REPLY_SCORES = f"""
SELECT lead_id, last(score ORDER BY batch_no, reply_id, entry_no) AS score,
       max(batch_no) AS batch_no, count(*) AS times_scored
FROM ({REPLY_SCORES}) GROUP BY lead_id
"""

TOUCHES_PER_LEAD = f"FROM ({TOUCH_SUMMARY}) WHERE lead_id IS NOT NULL"

_FIRST_NON_NULL_ATTRIBUTES = ", ".join(
    f"first({name} ORDER BY created_date, lead_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in COMPANY_ATTRIBUTES
)
COMPANY_PROFILES = f"""
SELECT company_key, count(*) AS leads,
       first(lead_id ORDER BY created_date, lead_id) AS first_lead_id, {_FIRST_NON_NULL_ATTRIBUTES}
FROM ({LIVE_CONTACTS}) WHERE company_key IS NOT NULL AND created_date IS NOT NULL
GROUP BY company_key
"""

BAYES_PARAMETERS_OF_ALL_LEADS = f"""
{bayes_ctes_sql("FROM training_leads", "FROM training_leads")}
SELECT * EXCLUDE (model_key) FROM parameters
"""

DAILY_SCORE_VOLUMES = """
SELECT created_at::DATE AS score_date, count(*) AS log_rows,
       count(*) FILTER (is_good IS NOT TRUE) AS bad_rows,
       count(*) FILTER (is_good AND score > 0.5) AS above_cutoff,
       avg(score) FILTER (is_good) AS mean_score
FROM (SELECT *, lead_id IS NOT NULL AND score BETWEEN 0 AND 1 AS is_good FROM score_log)
WHERE created_at IS NOT NULL GROUP BY score_date
"""
