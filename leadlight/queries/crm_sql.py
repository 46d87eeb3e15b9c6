"""DuckDB reference SQL for testing the CRM queries. Not optimised for scale."""

from leadlight.schema import FEATURE_TABLE

COMPANY_ATTRIBUTES = (
    "postal_code",
    "state",
    "country",
    "company_type",
    "number_of_employees",
)
LOCAL_MONTH = """
date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', created_date)))::DATE
"""
IN_COHORT = "created_date >= '2024-05-01 07:00' AND created_date < '2025-05-01 07:00'"
IN_LAST_MONTHS_COHORT = (
    "created_date >= '2024-04-01 07:00' AND created_date < '2025-04-01 07:00'"
)
AFTER_COHORT = (
    "created_date >= '2025-05-01 07:00' AND created_date < '2025-09-01 07:00'"
)

LIVE_OUTCOMES = f"""
SELECT id AS lead_id, created_date, {LOCAL_MONTH} AS local_month,
       (intro_meeting IS TRUE)::INT AS meeting,
       (converted_opportunity_id IS NOT NULL)::INT AS opportunity
FROM crm_leads WHERE NOT is_deleted
"""

COHORT_OUTCOMES = f"{LIVE_OUTCOMES} AND {IN_COHORT}"

ENGAGEMENT_ATTRIBUTES = """
SELECT id AS lead_id,
       ((lead_group = 'Inbound') IS TRUE)::INT AS inbound,
       (form_fillout IS TRUE)::INT AS inbound_form,
       (search_text IS NOT NULL)::INT AS search_phrase,
       (content_download IS TRUE)::INT AS content_downloaded,
       lower(department) AS department, source_type
FROM crm_leads
"""

# The seniority rules expressed as case-sensitive regexes.
_SENIORITY_PATTERNS = {
    "founder": "[fF]ounder",
    "president": "^[^ice|VP]*[pP]resident",
    "cto": "CTO|cto|[tT]echnical [oO]fficer",
    "ceo": "CEO|ceo|[eE]xecutive [oO]fficer",
    "cfo": "CFO|cfo|[fF]inancial [oO]fficer",
    "coo": "COO|coo|[oO]perational [oO]fficer",
    "cio": "CIO|cio|[iI]nformation [oO]fficer",
    "cmo": "CMO|cmo|[mM]arketing [oO]fficer",
    "vp": "VP|vp|[vV]ice [pP]res",
}
_SENIORITY = ", ".join(
    f"regexp_matches(title, '{pattern}')::INT AS {name}"
    for name, pattern in _SENIORITY_PATTERNS.items()
)
TITLE_SENIORITY_FLAGS = f"SELECT id AS lead_id, {_SENIORITY} FROM crm_leads"

TITLE_FUNCTION_FLAGS = """
SELECT id AS lead_id,
       contains(words, 'director')::INT AS director,
       contains(words, 'scientist')::INT AS data_scientict,
       contains(words, 'analyst')::INT AS analyst,
       regexp_matches(words, 'engineer|developer')::INT AS engineer_developer,
       contains(words, 'consultant')::INT AS consultant,
       contains(words, 'product')::INT AS product,
       contains(words, 'architect')::INT AS architect,
       contains(words, 'manager')::INT AS manager,
       contains(words, 'technology')::INT AS technology,
       contains(words, 'intelligence')::INT AS business_intelligence
FROM (SELECT id, lower(title) AS words FROM crm_leads)
"""

_LEAD_LOCATIONS = """
SELECT *, lower(coalesce(country, inferred_country, tracked_country)) AS land,
       coalesce(postal_code, inferred_postal_code) AS code
FROM crm_leads
"""

CLEAN_COUNTRY_STATE = f"""
WITH rules(precedence, pattern, code) AS (VALUES
    (1, '%united states%', 'us'), (2, '%usa%', 'us'), (3, '%united kingdom%', 'uk'),
    (4, '%canada%', 'ca'), (5, '%can', 'ca'), (6, '%india%', 'in'), (7, '%israel%', 'il'),
    (8, '%france%', 'fr'), (9, '%brazil%', 'br'))
SELECT id AS lead_id,
       coalesce((SELECT arg_min(rules.code, precedence) FROM rules WHERE land LIKE pattern), land)
           AS country,
       lower([s FOR s IN [state, inferred_state, tracked_state]
              IF regexp_full_match(s, '[a-zA-Z]{{2}}')][1]) AS state
FROM ({_LEAD_LOCATIONS})
"""

CLEAN_POSTAL_CODE = rf"""
SELECT id AS lead_id, coalesce(
    [z FOR z IN [postal_code, inferred_postal_code] IF regexp_full_match(z, '\d{{5}}')][1],
    if(regexp_matches(code, '\d{{5}}-\d{{3}}'), substr(code, 1, 5), NULL),
    if(regexp_full_match(code, '\d{{4}}') AND regexp_matches(land, 'united states|usa|^us$'),
       '0' || code, NULL),
    if(regexp_full_match(code, '[[:alnum:]]{{2,4}}[[:space:]][[:alnum:]]{{3}}'), upper(code), NULL)
) AS postal_code
FROM ({_LEAD_LOCATIONS})
"""

# URL substrings and their channels, in order of precedence.
_CHANNELS = """
WHEN contains(referrer_url, 'google') THEN 'Google'
WHEN contains(referrer_url, 'ownsite') THEN 'Ownsite'
WHEN contains(referrer_url, 'quora') THEN 'Quora'
WHEN contains(referrer_url, 'aws') THEN 'AWS'
WHEN contains(referrer_url, 'linkedin') THEN 'LinkedIn'
WHEN contains(referrer_url, 'techcrunch') THEN 'Techcrunch'
WHEN contains(referrer_url, 'snowplowanalytics') THEN 'Snowplow'
WHEN contains(referrer_url, 'getapp') THEN 'Getapp'
"""
REFERRER_CHANNEL = f"""
SELECT id AS lead_id,
       CASE {_CHANNELS} ELSE if(referrer_url IS NULL, 'Unknown', 'Other') END AS original_referrer
FROM crm_leads
"""

COMPANY_KEYS = """
WITH stems AS (
    SELECT id, regexp_replace(
        lower(company), '[.,[:space:]](inc|ltd|llc|llp|incorporated)+[^a-zA-Z]*$', '') AS stem
    FROM crm_leads)
SELECT id AS lead_id, regexp_replace(trim(stem, ' '), '[[:punct:]]', '', 'g') AS clean_name,
       md5(clean_name) AS company_key
FROM stems
"""

NEWEST_LEAD_TIME = "SELECT max(created_date) AS newest_created FROM crm_leads"

NAMED_TOUCHES = """
SELECT m.*, c.name AS campaign_name
FROM campaign_members m JOIN campaigns c ON c.id = m.campaign_id
"""


def _touch_summary_sql(touches_sql: str) -> str:
    return f"""
    SELECT lead_id, campaign_touches, names[1] AS first_campaign, names[-1] AS last_campaign
    FROM (SELECT lead_id, count(*) AS campaign_touches,
                 list(campaign_name ORDER BY created_date NULLS LAST, id)
                     FILTER (campaign_name IS NOT NULL) AS names
          FROM ({touches_sql}) GROUP BY lead_id)
    """


TOUCH_SUMMARY = _touch_summary_sql(NAMED_TOUCHES)

TOUCH_FIRST_LAST = f"""
SELECT id AS member_id, t.lead_id, campaign_name, first_campaign, last_campaign
FROM ({NAMED_TOUCHES}) t JOIN ({TOUCH_SUMMARY}) s ON t.lead_id IS NOT DISTINCT FROM s.lead_id
"""

LEAD_TOUCH_SUMMARY = f"""
SELECT lead_id, campaign_touches, first_campaign, last_campaign
FROM ({LIVE_OUTCOMES}) LEFT JOIN ({TOUCH_SUMMARY}) USING (lead_id)
"""

LIVE_CONTACTS = f"""
SELECT * FROM ({LIVE_OUTCOMES})
JOIN ({COMPANY_KEYS}) USING (lead_id)
JOIN ({CLEAN_POSTAL_CODE}) USING (lead_id)
JOIN ({CLEAN_COUNTRY_STATE}) USING (lead_id)
JOIN (SELECT id AS lead_id, company_type, number_of_employees FROM crm_leads) USING (lead_id)
"""


def _company_features_sql(
    date_filter: str, frame_end: str = "UNBOUNDED FOLLOWING"
) -> str:
    first_value_exprs = ", ".join(
        f"first_value({name} IGNORE NULLS) OVER seen AS {name}"
        for name in COMPANY_ATTRIBUTES
    )
    return f"""
    SELECT lead_id, meeting, opportunity, company_key,
           row_number() OVER seen AS nth_contact, {first_value_exprs}
    FROM ({LIVE_CONTACTS}) WHERE {date_filter}
    WINDOW seen AS (PARTITION BY company_key ORDER BY created_date, lead_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})
    """


def _feature_table_sql(date_filter: str) -> str:
    return f"""
    SELECT {", ".join(FEATURE_TABLE.names)} FROM ({_company_features_sql(date_filter)})
    JOIN ({TITLE_SENIORITY_FLAGS}) USING (lead_id)
    JOIN ({TITLE_FUNCTION_FLAGS}) USING (lead_id)
    JOIN ({ENGAGEMENT_ATTRIBUTES}) USING (lead_id)
    JOIN ({REFERRER_CHANNEL}) USING (lead_id)
    LEFT JOIN ({TOUCH_SUMMARY}) USING (lead_id)
    """


def _snapshot_sql(month: str) -> str:
    date_filter = f"datediff('month', local_month, DATE '{month}') BETWEEN 4 AND 15"
    return f"SELECT DATE '{month}' AS snapshot_month, * FROM ({_feature_table_sql(date_filter)})"


_ATTRIBUTES = ", ".join(COMPANY_ATTRIBUTES)

COMPANY_CONTACT_ORDER = f"""
SELECT lead_id, company_key, nth_contact FROM ({_company_features_sql(IN_COHORT)})
"""

COMPANY_BACKFILL = (
    f"SELECT lead_id, {_ATTRIBUTES} FROM ({_company_features_sql(IN_COHORT)})"
)

LEAD_FEATURE_TABLE = _feature_table_sql(IN_COHORT)

LIVE_LEAD_FEATURES = _feature_table_sql("true")
NEWER_LEAD_FEATURES = _feature_table_sql(AFTER_COHORT)

FEATURE_HISTORY = " UNION ALL ".join(
    _snapshot_sql(f"2025-0{month}-01") for month in range(3, 9)
)

_EARLY_TOUCHES = f"""
SELECT t.* FROM ({NAMED_TOUCHES}) t JOIN crm_leads l ON l.id = t.lead_id
WHERE t.created_date < l.created_date + INTERVAL 24 HOURS
"""
POINT_IN_TIME_FEATURES = f"""
SELECT lead_id, meeting, campaign_touches, first_campaign, last_campaign, nth_contact, {_ATTRIBUTES}
FROM ({_company_features_sql(IN_COHORT, "CURRENT ROW")})
LEFT JOIN ({_touch_summary_sql(_EARLY_TOUCHES)}) USING (lead_id)
"""

_CHANGED_COLUMN_COUNT = " + ".join(
    f"(o.{n} IS DISTINCT FROM n.{n})::INT" for n in FEATURE_TABLE.names
)
MONTHLY_FEATURE_CHANGES = f"""
SELECT lead_id,
       CASE WHEN o.lead_id IS NULL THEN 'inserted' WHEN n.lead_id IS NULL THEN 'deleted'
            WHEN {_CHANGED_COLUMN_COUNT} > 0 THEN 'updated' ELSE 'kept' END AS outcome,
       if(o.lead_id = n.lead_id, {_CHANGED_COLUMN_COUNT}, NULL) AS changed_columns,
       o.nth_contact AS old_nth_contact, n.nth_contact AS new_nth_contact
FROM ({_feature_table_sql(IN_LAST_MONTHS_COHORT)}) o FULL JOIN ({LEAD_FEATURE_TABLE}) n USING (lead_id)
"""

CAMPAIGN_ATTRIBUTION = f"""
WITH credits AS (
    SELECT unnest(['first', 'last']) AS touch_rule,
           unnest([first_campaign, last_campaign]) AS campaign_name, meeting, opportunity
    FROM ({COHORT_OUTCOMES}) JOIN ({TOUCH_SUMMARY}) USING (lead_id))
SELECT touch_rule, campaign_name, count(*) AS leads, sum(meeting)::BIGINT AS meetings,
       sum(opportunity)::BIGINT AS opportunities, avg(meeting) AS meeting_rate
FROM credits WHERE campaign_name IS NOT NULL GROUP BY ALL
"""

MONTHLY_CHANNEL_FUNNEL = f"""
SELECT local_month, original_referrer, count(*) AS leads, count(campaign_touches) AS touched_leads,
       sum(meeting)::BIGINT AS meetings, sum(opportunity)::BIGINT AS opportunities,
       avg(meeting) AS meeting_rate
FROM ({LIVE_OUTCOMES}) JOIN ({REFERRER_CHANNEL}) USING (lead_id)
LEFT JOIN ({TOUCH_SUMMARY}) USING (lead_id)
WHERE created_date IS NOT NULL GROUP BY ALL
"""

CRM_QUALITY = """
WITH verdicts AS (
    SELECT 'crm_leads' AS table_name,
           unnest(['not_live', 'no_date', 'no_company', 'no_title']) AS check_name,
           unnest([count(*) FILTER (is_deleted IS NOT FALSE), count(*) - count(created_date),
                   count(*) - count(company), count(*) - count(title)]) AS failed_rows,
           count(*) AS total_rows
    FROM crm_leads
    UNION ALL
    SELECT 'campaign_members', unnest(['repeated', 'no_date', 'unknown_lead', 'unknown_campaign']),
           count(*)
           - unnest([count(DISTINCT m.id), count(m.created_date), count(l.id), count(c.id)]),
           count(*)
    FROM campaign_members m
    LEFT JOIN crm_leads l ON l.id = lead_id LEFT JOIN campaigns c ON c.id = campaign_id
    UNION ALL
    SELECT 'campaigns', 'no_name', count(*) - count(name), count(*) FROM campaigns)
SELECT * FROM verdicts
"""

EXACT_CAMPAIGN_REACH = f"""
SELECT campaign_id, campaign_name, count(*) AS touches, count(DISTINCT lead_id) AS leads,
       count(DISTINCT company_key) AS companies
FROM ({NAMED_TOUCHES}) JOIN ({LIVE_CONTACTS}) USING (lead_id) GROUP BY ALL
"""

HEAVY_COMPANIES = f"""
SELECT clean_name, count(*) AS leads, (sum(count(*)) OVER ())::BIGINT AS total_leads
FROM ({LIVE_CONTACTS}) WHERE clean_name IS NOT NULL GROUP BY clean_name
QUALIFY 500 * leads >= total_leads
"""
