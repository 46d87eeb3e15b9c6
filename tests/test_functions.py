"""Test column functions against hand-computed examples."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlight.functions.companies import clean_company_name
from leadlight.functions.expressions import map_lookup, sql_text
from leadlight.functions.geography import clean_country, clean_postal_code, clean_state
from leadlight.functions.parsing import (
    column_name,
    header_name,
    parse_integer_sql,
    parse_json_object,
)
from leadlight.functions.referrers import referrer_bucket
from leadlight.functions.scores import classify, correlation_p_value, inverse_logit
from leadlight.functions.titles import title_function, title_seniority
from leadlight.schema import INT, TEXT, struct
from tests.awkward import LEVELS
from tests.support import make_dataframe


def assert_expected_outputs(spark, column_fn, examples):
    """Assert that `column_fn` maps each key in `examples`, passed as string columns, to its value."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in examples]
    columns = [f"c{n}" for n in range(len(inputs[0]))]
    df = make_dataframe(spark, ", ".join(f"{name} string" for name in columns), inputs)
    actual = [row[0] for row in df.select(column_fn(*map(F.col, columns))).collect()]
    assert dict(zip(examples, actual)) == examples


def test_titles_set_independent_flags(spark):
    examples = {
        "Co-Founder & CEO": "founder ceo",
        "CEO & President": "president ceo",
        "Founder & President": "founder",
        "Vice President, Sales": "vp",
        "Director of Engineering": "cto director engineer_developer",
        "Chief Technology Officer": "technology",
        "Chief marketing Officer": "cmo",
        "Chief Operating Officer": "",
        "marketing coordinator": "coo",
        "Business Intelligence Analyst": "analyst business_intelligence",
        "Ceo": "",
    }
    title = F.col("title")
    df = make_dataframe(spark, "title string", zip([*examples, None]))
    *title_rows, null_row = df.select(
        *title_seniority(title), *title_function(title)
    ).collect()
    actual = [
        " ".join(name for name, flag in row.asDict().items() if flag)
        for row in title_rows
    ]
    assert dict(zip(examples, actual)) == examples
    assert tuple(null_row) == (None,) * 19


def test_country_uses_first_non_null_source(spark):
    examples = {
        (None, "USA", "Brazil"): "us",
        ("", "India", None): "",
        (None, None, "Vatican"): "ca",
        ("Jerusalem, Israel", None, None): "us",
        ("can\n", None, None): "can\n",
        ("Österreich", None, None): "österreich",
        (None, None, None): None,
    }
    assert_expected_outputs(spark, clean_country, examples)


def test_state_uses_first_valid_source(spark):
    examples = {("California", "TX", "wa"): "tx", ("ny\n", "Ontario", "07"): None}
    assert_expected_outputs(spark, clean_state, examples)


def test_postal_codes_are_validated_or_repaired(spark):
    examples = {
        ("10001-1234", "94107", None): "94107",
        ("10001-1234", None, None): "10001",
        ("zip 95060-123", None, None): "zip 9",
        ("2134", None, "us"): "02134",
        ("2134", None, "germany"): None,
        ("sw1a 1aa", None, None): "SW1A 1AA",
        ("n/a", "k1a 0b1", None): None,
        ("95060\n", None, "us"): None,
    }
    assert_expected_outputs(spark, clean_postal_code, examples)


def test_referrer_bucket_uses_first_matching_rule(spark):
    examples = {
        "https://getapp.example/?from=google": "Google",
        "https://example.org/" + "x" * 50_000 + "lawsuit": "AWS",
        "https://GOOGLE.example/": "Other",
        "": "Other",
        None: "Unknown",
    }
    assert_expected_outputs(spark, referrer_bucket, examples)
    assert_expected_outputs(
        spark,
        lambda url: referrer_bucket(url, [("b", "B")]),
        {"ab": "B", "aws": "Other"},
    )


def test_company_name_variants_are_normalised(spark):
    examples = {
        "Acme, Inc.": "acme",
        "Acme Incorporated": "acme",
        "A.C.M.E.": "acme",
        "Acme Inc 2010\n": "acme",
        "Acme " + "incltd" * 20_000: "acme",
        "Acme - Inc": "acme ",
        "Acme Inc LLC": "acme inc",
        "Zinc": "zinc",
        None: None,
    }
    assert_expected_outputs(spark, clean_company_name, examples)


def test_json_parsing_requires_single_valid_object(spark):
    invalid = [
        '{"a": "x"} more',
        '{"a": "x"}{}',
        '{"a": "x"},{}',
        '{"a": "x"}]',
        '[{"a": "x"}]',
    ]
    invalid += ['{"a": "x"', "{'a': 'x'}", '{"a": "x", "b": NaN}', "null", "", None]
    examples = {' {"a": "x"}\n': ("x",), "{}": (None,), **dict.fromkeys(invalid)}
    assert_expected_outputs(
        spark, lambda text: parse_json_object(text, struct(a=TEXT)), examples
    )


def test_integer_parsing_rejects_malformed_and_out_of_range_values(spark):
    invalid = ["", "+", "--1", "1-", " 1", "1\n", "1.0", "1e2", "１", "2147483648"]
    examples = {"+7": 7, "-007": -7, "2147483647": 2**31 - 1, **dict.fromkeys(invalid)}
    assert_expected_outputs(
        spark, lambda _: F.expr(parse_integer_sql("c0", INT)), examples
    )


def test_header_and_column_name_roundtrip():
    assert column_name("Lead Report Lead ID") == "lead_id"
    assert column_name(header_name("number_of_employees")) == "number_of_employees"


def test_literals_preserve_edge_case_strings(spark):
    levels = {
        level: n for n, level in enumerate([*LEVELS, "x" * 60_000]) if level is not None
    }
    assert_expected_outputs(
        spark,
        lambda key: map_lookup(key, levels, "int"),
        {**levels, "new": None, None: None},
    )
    assert list(spark.range(1).selectExpr(*map(sql_text, levels)).first()) == list(
        levels
    )


def test_zero_log_odds_classify_as_negative(spark):
    examples = {"0": 0, "0.001": 1, "-1000": 0, "1000": 1}
    assert_expected_outputs(
        spark,
        lambda log_odds: classify(inverse_logit(log_odds.cast("double"))),
        examples,
    )


@pytest.mark.parametrize("observations", [3, 4, 5, 30, 401, 402, 403, 5_000, 10**11])
def test_p_values_match_numerical_integration(spark, observations):
    dof = observations - 2
    t_statistics = [0.0, 0.4, -1.0, 2.0, 2.58, 6.0]
    angles = np.linspace(0, min(math.pi / 2, 12 / math.sqrt(dof)), 400_001)[:-1]
    density = np.exp((dof - 1) / 2 * np.log1p(-np.sin(angles) ** 2))
    cumulative_mass = np.cumsum(density) - density / 2 - density[0] / 2
    t_angles = [math.atan(abs(t) / math.sqrt(dof)) for t in t_statistics]
    expected = 1 - np.interp(t_angles, angles, cumulative_mass) / (
        cumulative_mass[-1] + density[-1]
    )

    df = make_dataframe(
        spark, "r double", [(t / math.sqrt(dof + t * t),) for t in t_statistics]
    )
    actual = df.select(correlation_p_value(F.col("r"), observations)).collect()
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-6)
