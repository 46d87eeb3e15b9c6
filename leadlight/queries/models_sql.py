"""Unoptimised DuckDB SQL reference implementations of the naive Bayes queries, used in tests."""

from leadlight.queries.crm_sql import (
    COHORT_OUTCOMES,
    COMPANY_ATTRIBUTES,
    LEAD_FEATURE_TABLE,
    POINT_IN_TIME_FEATURES,
)
from leadlight.queries.preparation_sql import (
    SPLIT_LEADS,
    TEXT_PREDICTORS,
    unpivot_predictors_sql,
    train_test_split_sql,
    sql_type,
)
from leadlight.schema import DEPLOYED_PREDICTORS, PREDICTORS

TRAIN_LEADS = f"FROM ({SPLIT_LEADS}) WHERE split_name = 'train'"
HOLDOUT_LEADS = f"FROM ({SPLIT_LEADS}) WHERE split_name = 'test'"


def _feed_value_sql(name: str) -> str:
    text_expr = (
        f"""coalesce(record ->> '$."lead_report.{name}"', record ->> '$.{name}')"""
    )
    if name == "lead_id" or name in TEXT_PREDICTORS:
        return f"{text_expr} AS {name}"
    return f"try_cast(regexp_extract({text_expr}, '^[+-]?[0-9]+$') AS {sql_type(name)}) AS {name}"


FEED_RECORDS = f"""
SELECT feed_id, fetched_at, {", ".join(map(_feed_value_sql, ["lead_id", *PREDICTORS]))}
FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS record FROM scoring_feed)
WHERE lead_id != ''
"""

NEW_LEADS = (
    f"FROM ({FEED_RECORDS}) QUALIFY feed_id = max(feed_id) OVER (PARTITION BY lead_id)"
)


def bayes_ctes_sql(
    train_query: str,
    scoring_query: str,
    label: str = "meeting",
    model: str = "0",
    key: str = "lead_id",
) -> str:
    """Build a WITH clause defining the `parameters`, `factors` and `scores` CTEs per `model`."""
    return f"""
    WITH train AS (SELECT *, {model} AS model_key, {label} AS label FROM ({train_query})),
    scored AS (SELECT *, {model} AS model_key FROM ({scoring_query})),
    train_cells AS ({unpivot_predictors_sql("FROM train", DEPLOYED_PREDICTORS)}),
    priors AS (
        SELECT model_key, label, count(*) AS size,
               (sum(count(*)) OVER (PARTITION BY model_key))::BIGINT AS train_rows
        FROM train GROUP BY model_key, label),
    parameters AS (
        SELECT model_key, '{label}' AS predictor, '' AS level, label, size AS n,
               size / train_rows AS share, NULL::DOUBLE AS mean, NULL::DOUBLE AS deviation
        FROM priors
        UNION ALL BY NAME
        SELECT model_key, predictor, level, p.label, count(*) FILTER (c.label = p.label) AS n,
               n / any_value(size) AS share
        FROM train_cells c JOIN priors p USING (model_key) WHERE level IS NOT NULL
        GROUP BY model_key, predictor, level, p.label
        UNION ALL BY NAME
        SELECT model_key, predictor, '' AS level, label, count(value) AS n, avg(value) AS mean,
               if(min(value) < max(value), stddev_samp(value), 0.001) AS deviation
        FROM train_cells WHERE level IS NULL GROUP BY model_key, predictor, label),
    factors AS (
        SELECT {key}, predictor, label, coalesce(c.level, value::BIGINT::TEXT) AS shown_value,
               if(c.level IS NULL,
                  -pow((value - mean) / deviation, 2) / 2 - ln(deviation * sqrt(2 * pi())),
                  ln(if(share = 0, 0.001, share))) AS log_factor
        FROM ({unpivot_predictors_sql("FROM scored", DEPLOYED_PREDICTORS)}) c
        JOIN parameters p USING (model_key, predictor) WHERE p.level = coalesce(c.level, '')
        QUALIFY bool_and(log_factor IS NOT NULL) OVER (PARTITION BY {key}, predictor)),
    weights AS (
        SELECT {key}, label, train_rows,
               ln(size / train_rows) + coalesce(sum(log_factor), 0) AS log_weight,
               exp(log_weight - max(log_weight) OVER (PARTITION BY {key})) AS weight
        FROM scored JOIN priors USING (model_key) LEFT JOIN factors USING ({key}, label)
        GROUP BY {key}, label, size, train_rows),
    scores AS (
        SELECT *, if(posterior < 1e-300, 0, posterior) AS score, (score > 0.5)::INT AS predicted
        FROM (SELECT {key}, train_rows, sum(weight * label) / sum(weight) AS posterior
              FROM weights GROUP BY ALL)
        JOIN scored USING ({key}))
    """


def mid_rank_sql(score_expr: str, partition_by: str) -> str:
    """Build the `mid_rank` expression: rank by score within a partition, averaging tied ranks."""
    return f"""
    rank() OVER (PARTITION BY {partition_by} ORDER BY {score_expr})
    + (count(*) OVER (PARTITION BY {partition_by}, {score_expr}) - 1) / 2 AS mid_rank
    """


RANK_SUM_AUC = """
(sum(mid_rank * meeting) - sum(meeting) * (sum(meeting) + 1) / 2)
/ nullif(sum(meeting) * sum(1 - meeting), 0)
"""

BAYES_PARAMETERS = f"""
{bayes_ctes_sql(TRAIN_LEADS, HOLDOUT_LEADS)} SELECT * EXCLUDE (model_key) FROM parameters
"""

BAYES_HOLDOUT_SCORES = f"""
{bayes_ctes_sql(TRAIN_LEADS, HOLDOUT_LEADS)} SELECT lead_id, meeting, score, predicted FROM scores
"""

BAYES_OPPORTUNITY_SCORES = f"""
{bayes_ctes_sql(TRAIN_LEADS, HOLDOUT_LEADS, "opportunity")}
SELECT lead_id, opportunity, score, predicted FROM scores
"""

BAYES_SCORE_REASONS = f"""
{bayes_ctes_sql(TRAIN_LEADS, NEW_LEADS)},
effects AS (
    SELECT lead_id, predictor, shown_value, sum(if(label = 1, log_factor, -log_factor)) AS effect
    FROM factors GROUP BY ALL HAVING count(*) = 2)
SELECT lead_id,
       (row_number() OVER (
           PARTITION BY lead_id ORDER BY round(abs(effect), 9) DESC, predictor))::INT AS place,
       predictor, shown_value, effect
FROM effects QUALIFY place <= 3
"""

_LEADS_WITH_FOLD = """
SELECT *, (('0x' || right(md5('111:' || lead_id), 8))::BIGINT % 5)::INT AS assessed
FROM training_leads
"""
_OTHER_FOLDS = f"""
SELECT * REPLACE (unnest([f FOR f IN range(5) IF f != assessed]) AS assessed) FROM ({_LEADS_WITH_FOLD})
"""
BAYES_CROSS_VALIDATION = f"""
{bayes_ctes_sql(_OTHER_FOLDS, _LEADS_WITH_FOLD, model="assessed")}
SELECT assessed AS fold, train_rows, count(*) AS test_rows, sum(meeting)::BIGINT AS meetings,
       avg((predicted = meeting)::INT) AS accuracy, {RANK_SUM_AUC} AS auc
FROM (SELECT *, {mid_rank_sql("round(score, 9)", "assessed")} FROM scores) GROUP BY ALL
"""

_FEATURES_WITH_MONTH = f"""
SELECT f.*, local_month AS assessed
FROM ({LEAD_FEATURE_TABLE}) f JOIN ({COHORT_OUTCOMES}) USING (lead_id)
"""
_EARLIER_MONTHS = f"""
SELECT leads.* REPLACE (local_month AS assessed) FROM ({_FEATURES_WITH_MONTH}) leads
JOIN (SELECT DISTINCT local_month FROM ({COHORT_OUTCOMES})) ON leads.assessed < local_month
"""
BAYES_TIME_BACKTEST = f"""
{bayes_ctes_sql(_EARLIER_MONTHS, _FEATURES_WITH_MONTH, model="assessed")}
SELECT assessed AS local_month, train_rows, count(*) AS test_rows, sum(meeting)::BIGINT AS meetings,
       avg(score) AS mean_score, {RANK_SUM_AUC} AS auc
FROM (SELECT *, {mid_rank_sql("round(score, 9)", "assessed")} FROM scores) GROUP BY ALL
"""


def _holdout_metrics_sql(name: str, features_query: str) -> str:
    split_prefix = f"FROM ({train_test_split_sql(features_query)}) WHERE split_name ="
    return f"""
    {bayes_ctes_sql(f"{split_prefix} 'train'", f"{split_prefix} 'test'")}
    SELECT '{name}' AS feature_set, train_rows, count(*) AS test_rows,
           sum(meeting)::BIGINT AS meetings, avg((predicted = meeting)::INT) AS accuracy,
           avg(score) AS mean_score, {RANK_SUM_AUC} AS auc
    FROM (SELECT *, {mid_rank_sql("round(score, 9)", "train_rows")} FROM scores) GROUP BY train_rows
    """


_FIRST_SCORED_FEATURES = f"""
FROM (SELECT * EXCLUDE (meeting, nth_contact, campaign_touches, first_campaign, last_campaign,
                        {", ".join(COMPANY_ATTRIBUTES)})
      FROM ({LEAD_FEATURE_TABLE}))
JOIN ({POINT_IN_TIME_FEATURES}) USING (lead_id)
"""
QUALITY_WITH_AND_WITHOUT_HINDSIGHT = f"""
({_holdout_metrics_sql("hindsight", LEAD_FEATURE_TABLE)})
UNION ALL ({_holdout_metrics_sql("first_scored", _FIRST_SCORED_FEATURES)})
"""

_COHORT_SPLIT_PREFIX = (
    f"FROM ({train_test_split_sql(LEAD_FEATURE_TABLE)}) WHERE split_name ="
)


def _cohort_metrics_sql(model_role: str, train_query: str) -> str:
    return f"""
    {bayes_ctes_sql(train_query, f"{_COHORT_SPLIT_PREFIX} 'test'")}
    SELECT '{model_role}' AS model_role, train_rows, count(*) AS test_rows,
           sum(meeting)::BIGINT AS meetings, avg(score) AS mean_score, {RANK_SUM_AUC} AS auc
    FROM (SELECT *, {mid_rank_sql("round(score, 9)", "train_rows")} FROM scores) GROUP BY train_rows
    """


CURRENT_AGAINST_CANDIDATE = f"""
SELECT *, row_number() OVER (ORDER BY auc DESC, model_role DESC) = 1 AS deployed
FROM (({_cohort_metrics_sql("current", TRAIN_LEADS)})
      UNION ALL ({_cohort_metrics_sql("candidate", f"{_COHORT_SPLIT_PREFIX} 'train'")}))
"""
