"""Unoptimised DuckDB SQL reference implementations of the preparation queries, used in tests."""

from leadlight.schema import DEPLOYED_PREDICTORS, FEATURE_TABLE, PREDICTORS, TEXT

TEXT_PREDICTORS = [name for name in PREDICTORS if FEATURE_TABLE[name].dataType == TEXT]
NUMERIC_PREDICTORS = [name for name in PREDICTORS if name not in TEXT_PREDICTORS]
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_PREDICTORS)


def sql_type(column: str) -> str:
    """Return the SQL type of a feature table column."""
    return FEATURE_TABLE[column].dataType.simpleString()


def train_test_split_sql(query: str) -> str:
    """Build SQL that adds a train/test `split_name` column to `query`."""
    return f"""
    SELECT *, if(5 * row_number() OVER (ORDER BY md5('111:' || lead_id), lead_id)
                 <= 4 * count(*) OVER (), 'train', 'test') AS split_name
    FROM ({query})
    """


def unpivot_predictors_sql(
    query: str, predictors: tuple[str, ...] | list[str] = PREDICTORS
) -> str:
    """Build SQL that unpivots `query` into `predictor` rows with a `level` or numeric `value`."""
    predictor_structs = ", ".join(
        (
            f"{{predictor: '{name}', level: coalesce({name}, ''), value: NULL::DOUBLE}}"
            if name in TEXT_PREDICTORS
            else f"{{predictor: '{name}', level: NULL::TEXT, value: {name}::DOUBLE}}"
        )
        for name in predictors
    )
    return f"SELECT *, unnest([{predictor_structs}], recursive := true) FROM ({query})"


_BLANKS_TO_NULL = ", ".join(
    f"nullif(nullif({name}, ''), 'NA') AS {name}" for name in TEXT_PREDICTORS
)
EXPORTED_TRAINING_LEADS = f"SELECT * REPLACE ({_BLANKS_TO_NULL}) FROM training_leads"

_CSV_CELLS = """
SELECT file_name, line_no,
       [nullif(nullif(if(c[1] = '"', replace(c[2:-2], '""', '"'), c), ''), 'NA')
        FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
FROM training_csv
WHERE line_no > 1 AND regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){38}')
"""
_NUMBERED_COLUMNS = list(enumerate(FEATURE_TABLE.names, 1))
_TYPED_COLUMNS = ", ".join(
    f"try_cast(cells[{i}] AS {sql_type(name)}) AS {name}"
    for i, name in _NUMBERED_COLUMNS
)
_HAS_VALID_NUMBERS = " AND ".join(
    f"(cells[{i}] IS NULL OR regexp_full_match(cells[{i}], '[+-]?[0-9]+') AND {name} IS NOT NULL)"
    for i, name in _NUMBERED_COLUMNS
    if name in NUMERIC_PREDICTORS
)
ACCEPTED_CSV_LINES = f"""
SELECT file_name, line_no, {_TYPED_COLUMNS} FROM ({_CSV_CELLS})
WHERE lead_id IS NOT NULL AND cells[2] IN ('0', '1') AND cells[3] IN ('0', '1') AND {_HAS_VALID_NUMBERS}
"""

CSV_COLUMN_PROFILE = rf"""
SELECT column_no::INT AS column_no, {FEATURE_TABLE.names}[column_no] AS column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(*) - count(cell) AS missing_cells, count(DISTINCT cell) AS distinct_values
FROM (SELECT unnest(range(1, 39)) AS column_no, unnest(cells) AS cell FROM ({_CSV_CELLS}))
GROUP BY column_no
"""

_DEPLOYED_COLUMNS = ", ".join(
    f"coalesce({name}, '') AS {name}" if name in TEXT_PREDICTORS else name
    for name in DEPLOYED_PREDICTORS
)
COMPLETE_CASES = f"""
SELECT * FROM (SELECT lead_id, meeting, {_DEPLOYED_COLUMNS} FROM training_leads) WHERE COLUMNS(*) IS NOT NULL
"""

SPLIT_LEADS = train_test_split_sql("FROM training_leads")

TRAIN_TEST_SPLIT = f"SELECT lead_id, split_name, meeting FROM ({SPLIT_LEADS})"

FACTOR_LEVELS = f"""
SELECT predictor, level,
       (row_number() OVER (PARTITION BY predictor ORDER BY level) - 1)::INT AS level_no,
       count(*) AS leads, sum(meeting)::BIGINT AS meetings, avg(meeting) AS meeting_rate
FROM ({unpivot_predictors_sql("FROM training_leads", TEXT_PREDICTORS)}) GROUP BY predictor, level
"""

_DENSE_MATRIX = f"""
SELECT lead_id, split_name, meeting, concat(predictor, dummy.level) AS feature,
       coalesce(value, (cell.level = dummy.level)::DOUBLE) AS feature_value
FROM ({unpivot_predictors_sql(SPLIT_LEADS)}) cell LEFT JOIN ({FACTOR_LEVELS}) dummy USING (predictor)
WHERE {IS_COMPLETE} AND level_no IS DISTINCT FROM 0
"""

DESIGN_MATRIX = f"""
SELECT lead_id, feature, feature_value, meeting FROM ({_DENSE_MATRIX}) WHERE feature_value != 0
"""


def _feature_selection_sql(fit_condition: str) -> str:
    return f"""
    WITH matrix AS NOT MATERIALIZED ({_DENSE_MATRIX}),
    counts AS (SELECT feature, count(*) AS n FROM matrix WHERE {fit_condition}
               GROUP BY feature, feature_value),
    variance AS (
        SELECT feature, count(*) AS distinct_values,
               coalesce(max(n) / list(n ORDER BY n DESC)[2], 0) AS freq_ratio,
               100 * count(*) / sum(n) AS pct_unique,
               distinct_values = 1 OR freq_ratio > 19 AND pct_unique <= 10 AS flagged
        FROM counts GROUP BY feature),
    varied AS (FROM matrix SEMI JOIN (FROM variance WHERE NOT flagged) USING (feature)),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
               corr(a.feature_value, b.feature_value) AS r
        FROM varied a JOIN varied b USING (lead_id, split_name) WHERE {fit_condition} GROUP BY ALL),
    means AS (SELECT feature_a AS feature, avg(abs(r)) AS mean FROM pairs GROUP BY ALL),
    verdicts AS (
        SELECT a.feature, a.mean AS mean_abs_r,
               (count(*) FILTER (abs(r) > 0.9 AND feature_a != feature_b))::INT AS close_partners,
               bool_or(abs(r) > 0.9 AND
                       if(abs(a.mean - b.mean) < 1e-9, feature_a > feature_b, a.mean > b.mean))
                   AS dropped
        FROM pairs JOIN means a ON a.feature = feature_a JOIN means b ON b.feature = feature_b
        GROUP BY ALL)
    """


NEAR_ZERO_VARIANCE = f"{_feature_selection_sql('true')} FROM variance"

FEATURE_CORRELATIONS = f"{_feature_selection_sql('true')} FROM pairs"

CORRELATED_FEATURE_VERDICTS = f"{_feature_selection_sql('true')} FROM verdicts"

SELECTED_DESIGN_MATRIX = f"""
{_feature_selection_sql("split_name = 'train'")},
scales AS (
    SELECT feature, avg(feature_value) AS mean, stddev_samp(feature_value) AS deviation
    FROM varied JOIN verdicts USING (feature) WHERE split_name = 'train' AND NOT dropped
    GROUP BY feature)
SELECT lead_id, split_name, meeting,
       list((feature_value - mean) / deviation ORDER BY feature) AS features
FROM varied JOIN scales USING (feature) GROUP BY ALL
"""
