"""Unoptimised DuckDB SQL reference implementations of the scoring jobs, used in tests."""

from leadlight.queries.crm_sql import (
    LEAD_FEATURE_TABLE,
    LIVE_LEAD_FEATURES,
    LIVE_OUTCOMES,
    NEWER_LEAD_FEATURES,
)
from leadlight.queries.models_sql import (
    FEED_RECORDS,
    NEW_LEADS,
    TRAIN_LEADS,
    bayes_ctes_sql,
)
from leadlight.queries.monitoring_sql import CURRENT_SCORES, LEADS_DUE_FOR_SCORING
from leadlight.queries.preparation_sql import train_test_split_sql

RUN_TIME = "TIMESTAMP '2025-08-15 12:00'"
NEXT_BATCH_NO = "(SELECT coalesce(max(batch_no), 0) + 1 FROM score_log)"

REPLY_SCORES = """
WITH lists AS (
    SELECT *, if(json_valid(body), body, NULL) -> '$.responses[*]' AS entries FROM scoring_replies),
entries AS (
    SELECT reply_id, generate_subscripts(entries, 1)::INT AS entry_no, batch_no,
           unnest(entries) AS entry
    FROM lists)
SELECT reply_id, entry_no, batch_no, entry ->> '$.id' AS lead_id,
       try_cast(entry ->> '$.result.Probability_1' AS DOUBLE) AS score
FROM entries
WHERE json_type(entry, '$.id') = 'VARCHAR' AND lead_id != '' AND score BETWEEN 0 AND 1
  AND json_type(entry, '$.result.Probability_1') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
"""

FEED_BATCH_SCORES = f"""
{bayes_ctes_sql(TRAIN_LEADS, NEW_LEADS)}
SELECT lead_id, score, {NEXT_BATCH_NO} AS batch_no, 'batch-' || {NEXT_BATCH_NO} AS batch_name,
       {RUN_TIME} AS created_at
FROM scores
"""

_DAILY_RECORDS = f"""
SELECT *, fetched_at::DATE AS run_date FROM ({FEED_RECORDS})
WHERE fetched_at > (SELECT coalesce(max(created_at), '-infinity') FROM score_log)
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY fetched_at::DATE, lead_id)
"""
DAILY_RUN_SCORES = f"""
{bayes_ctes_sql(TRAIN_LEADS, _DAILY_RECORDS, key="feed_id")}
SELECT {NEXT_BATCH_NO} + dense_rank() OVER (ORDER BY run_date) - 1 AS batch_no,
       lead_id, run_date, score
FROM scores
"""

_CRM_TRAIN_LEADS = (
    f"FROM ({train_test_split_sql(LEAD_FEATURE_TABLE)}) WHERE split_name = 'train'"
)
NEWER_LEAD_SCORES = f"""
{bayes_ctes_sql(_CRM_TRAIN_LEADS, NEWER_LEAD_FEATURES)}
SELECT lead_id, score, {NEXT_BATCH_NO} AS batch_no, {RUN_TIME} AS created_at FROM scores
"""

_DUE_FEATURES = (
    f"FROM ({LIVE_LEAD_FEATURES}) JOIN ({LEADS_DUE_FOR_SCORING}) USING (lead_id)"
)
DUE_LEAD_SCORES = f"""
{bayes_ctes_sql(TRAIN_LEADS, _DUE_FEATURES)}
SELECT lead_id, reason, nth_contact, score, {NEXT_BATCH_NO} AS batch_no, {RUN_TIME} AS created_at
FROM scores
"""

BATCHES_AFTER_REPLY_LOAD = f"""
WITH log AS (
    FROM score_log
    UNION ALL BY NAME
    SELECT entry.*, coalesce(received_at, {RUN_TIME}) AS created_at
    FROM ({REPLY_SCORES}) entry JOIN scoring_replies USING (reply_id))
SELECT coalesce(batch_no, 0) AS batch_no, count(*) AS log_rows, count(reply_id) AS added_rows,
       count(DISTINCT lead_id) AS leads, avg(score) FILTER (score BETWEEN 0 AND 1) AS mean_score,
       max(created_at) AS last_created_at
FROM log GROUP BY 1
"""

MERGED_CURRENT_SCORES = f"""
WITH replied AS (
    FROM ({REPLY_SCORES})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lead_id ORDER BY batch_no DESC, reply_id DESC, entry_no DESC)),
merged AS (
    SELECT lead_id, stored, replied,
           CASE WHEN stored.score IS NULL THEN 'inserted'
                WHEN replied.score IS NULL OR stored.batch_no > replied.batch_no THEN 'kept'
                ELSE 'updated' END AS outcome
    FROM ({CURRENT_SCORES}) stored FULL JOIN replied USING (lead_id))
SELECT lead_id, if(outcome = 'kept', stored.score, replied.score) AS score,
       if(outcome = 'kept', stored.batch_no, replied.batch_no) AS batch_no,
       outcome, stored.score AS previous_score
FROM merged SEMI JOIN ({LIVE_OUTCOMES}) USING (lead_id)
"""

DATABASE_ROWS_PER_LEAD = f"""
SELECT lead_id, count(*) AS stored_rows, min(score) AS min_score, max(score) AS max_score,
       {RUN_TIME} AS created_at
FROM ({REPLY_SCORES}) WHERE length(lead_id) <= 20 GROUP BY lead_id
"""
