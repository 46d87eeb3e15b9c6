"""Test cohort bounds, the train/test split, categorical encoding and feature selection."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from leadlight.operators import encoding, sampling
from leadlight.operators.leads import Cohort
from leadlight.operators.selection import FeatureCorrelations, build_variance_report
from tests.support import assert_same_rows, make_dataframe, to_sorted_tuples


def test_cohort_bounds_are_local_midnights():
    august = Cohort(datetime(2025, 8, 15, 12))
    assert (august.start, august.end) == (
        datetime(2024, 5, 1, 7),
        datetime(2025, 5, 1, 7),
    )
    assert (august.newer().start, august.newer().end) == (
        august.end,
        datetime(2025, 9, 1, 7),
    )
    assert august.earlier(5).start == datetime(2023, 12, 1, 8)
    assert Cohort(datetime(2025, 8, 1, 6, 59)).run_month == date(2025, 7, 1)
    tokyo = Cohort(
        datetime(2025, 1, 31, 15), months_back=2, months=1, time_zone="Asia/Tokyo"
    )
    assert (tokyo.start, tokyo.local_months) == (
        datetime(2024, 11, 30, 15),
        [date(2024, 12, 1)],
    )


def leads(spark, count):
    return spark.range(count).select(F.col("id").cast("string").alias("lead_id"))


@pytest.mark.parametrize(
    ("count", "share", "train"),
    [(0, 0.8, 0), (1, 0.8, 0), (11, 0.8, 8), (100, 0.29, 29), (5, 1, 5)],
)
def test_split_has_exact_train_fraction(spark, count, share, train):
    assert (
        sampling.train_rows(sampling.with_split(leads(spark, count), share)).count()
        == train
    )


def test_split_follows_hash_order_with_multi_pass_boundary_search(spark, monkeypatch):
    df = leads(spark, 20_000)
    monkeypatch.setattr(sampling, "BOUNDARY_CANDIDATES", 1)
    train_df = sampling.train_rows(sampling.with_split(df.repartition(5), 0.6, seed=3))
    assert_same_rows(
        train_df.drop("split_name"), df.orderBy(sampling.lead_hash(3)).limit(12_000)
    )


@pytest.mark.parametrize("inline_limit", [encoding.MAX_INLINE_LEVELS, 0])
def test_new_rows_are_encoded_with_fitted_levels(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(encoding, "MAX_INLINE_LEVELS", inline_limit)
    schema = "lead_id string, g string, x int"
    train_df = make_dataframe(
        spark, schema, [("1", "b", 1), ("2", "a", 1), ("3", "c", None)]
    )
    new_rows = [
        ("4", "c", 0),
        ("5", "unseen", 7),
        ("6", "a", 0),
        ("7", "b", None),
        ("8", None, 0),
    ]
    levels = encoding.fit_levels(train_df, ["g", "x"])
    matrix_df = encoding.build_sparse_design_matrix(
        make_dataframe(spark, schema, new_rows), levels, predictors=["g", "x"]
    )
    assert to_sorted_tuples(matrix_df) == [("4", "gc", 1.0), ("5", "x", 7.0)]


@pytest.mark.parametrize("inline_limit", [encoding.MAX_INLINE_LEVELS, 0])
def test_inline_lookup_and_join_produce_same_level_codes(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(encoding, "MAX_INLINE_LEVELS", inline_limit)
    df = make_dataframe(
        spark, "x int, g string", [(1, "b"), (2, None), (3, "a"), (4, "unseen")]
    )
    encoded_df, codes = encoding.Vocabulary.fit(df.filter("x < 4"), ["g", "x"]).coded(
        df
    )
    actual = sorted(row[0] for row in encoded_df.select(codes).collect())
    assert actual == [[1, 2], [2, 0], [3, 1], [4, None]]


def test_variance_filter_keeps_feature_at_frequency_ratio_threshold(spark):
    df = spark.range(100).selectExpr(
        "int(id < 5) AS five",
        "int(id < 4) AS four",
        "1 AS fixed",
        "if(id < 11, id, 0) AS varied",
    )
    report_df = build_variance_report(df, df.columns).select(
        "feature", "freq_ratio", "flagged"
    )
    assert to_sorted_tuples(report_df) == [
        ("five", 19.0, False),
        ("fixed", 0.0, True),
        ("four", 24.0, True),
        ("varied", 90.0, False),
    ]


def test_correlation_filter_drops_alphabetically_later_feature(spark):
    df = spark.range(60).selectExpr("id + 1e9 AS a", "-2 * id AS b", "id % 2 AS c")
    correlations = FeatureCorrelations.fit(df, df.columns)
    assert [feature.name for feature in correlations.select()] == ["a", "c"]
    t_tests = {
        row.feature_a + row.feature_b: row
        for row in correlations.significance().collect()
    }
    assert sorted(t_tests) == ["aa", "ab", "ac", "bb", "bc", "cc"]
    assert t_tests["ab"][2:] == (60, pytest.approx(-1), None, 0.0, True)
    assert t_tests["ac"][3:6] == pytest.approx(
        (0.0288715, 0.2199707, 0.8266664), abs=1e-6
    )
    assert not t_tests["ac"].significant
    assert (
        FeatureCorrelations.fit(df.limit(2), df.columns).significance().collect() == []
    )
