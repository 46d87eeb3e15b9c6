"""Test text statistics against hand-computed values and robust estimates against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlight.llm import staging
from leadlight.llm.quality_rules import evaluate_structure_rules
from leadlight.llm.robust_covariance import RobustCovariance, chi_square_quantile
from leadlight.llm.staging import StagingArea
from leadlight.llm.text_statistics import text_statistics
from tests.llm.corpora import index_by_doc_id, documents, generate_words, sentences
from tests.support import make_dataframe

EIGHT_WORD_TEXT = "a b c d e f g h"
# Counts of words, word characters, symbols, repeated lines and repeated words.
EXPECTED_COUNTS = {
    None: (0, 0, 0, 0, 0),
    " \n \n": (0, 0, 0, 0, 0),
    "né 😀#\u00a0<\x0bb": (3, 7, 2, 0, 0),
    "x\nx\r\nx\n\n\nx": (4, 4, 0, 2, 0),
    "a " * 8: (8, 8, 0, 0, 0),
    "a " * 9: (9, 9, 0, 0, 9),
    f"{EIGHT_WORD_TEXT} y {EIGHT_WORD_TEXT} z": (18, 18, 0, 0, 16),
    f"{EIGHT_WORD_TEXT} i\n{EIGHT_WORD_TEXT} i\n{EIGHT_WORD_TEXT.upper()}": (
        26,
        26,
        0,
        1,
        18,
    ),
}


def test_statistics_match_hand_computed_counts(spark):
    counts_df = documents(spark, list(EXPECTED_COUNTS)).select(
        "doc_id", text_statistics(F.col("text"))
    )
    assert [tuple(row[1][:5]) for row in sorted(counts_df.collect())] == list(
        EXPECTED_COUNTS.values()
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(1 - 1e-6, 2) == pytest.approx(
        -2 * np.log(1e-6), abs=1e-6
    )


def test_estimates_are_robust_to_correlation_outliers(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 2_000)
    outliers = rng.normal([1.8, -1.8, 0], 0.2, (300, 3))
    rows = [
        (s, *(point + 10 * s))
        for s in (0, 1)
        for point in np.vstack([inliers, outliers])
    ]
    points_df = make_dataframe(
        spark, "stratum long, x0 double, x1 double, x2 double", rows
    )

    estimator = RobustCovariance([0.01] * 3)
    with StagingArea(spark) as staging_area:
        joined_df = points_df.join(estimator.fit(points_df, staging_area), "stratum")
        results = joined_df.withColumn("distance", estimator.distance()).toPandas()
    for stratum, group in results.groupby("stratum"):
        center = group["center"].iloc[0]
        precision = np.zeros((3, 3))
        precision[np.triu_indices(3)] = group["precision"].iloc[0]
        precision += np.triu(precision, 1).T
        assert center == pytest.approx(inliers.mean(0) + 10 * stratum, abs=0.08)
        assert np.linalg.inv(precision) == pytest.approx(
            np.cov(inliers.T), rel=0.1, abs=0.08
        )
        offsets = group[["x0", "x1", "x2"]].to_numpy() - center
        assert group["distance"].to_numpy() == pytest.approx(
            (offsets @ precision * offsets).sum(1)
        )
        assert 295 <= (group["distance"] > chi_square_quantile(0.9999, 3)).sum() <= 303


def test_rules_are_evaluated_per_source_and_count_duplicates_once(spark):
    def make_table_text(seed):
        return " | ".join(generate_words(seed, 60 + seed % 90))

    rows = [(sentences(generate_words(n, 40 + 5 * n)), "web") for n in range(100)]
    rows += [(make_table_text(n), "tables") for n in range(100, 120)]
    rows += [(make_table_text(7), "web")] * 200
    rows += [
        (sentences(generate_words(500, 100)), "tiny"),
        (sentences(generate_words(501, 100)).upper(), "tiny"),
    ]
    rows_with_ids = [(n, text, "en", source) for n, (text, source) in enumerate(rows)]
    corpus_df = make_dataframe(
        spark, "doc_id long, text string, lang string, source string", rows_with_ids
    )
    results = index_by_doc_id(evaluate_structure_rules(corpus_df, min_group=20))
    assert [n for n in sorted(results) if results[n].kept] == [*range(120), 320]
    assert not any(row.base_failed for row in results.values())


def test_handles_edge_case_and_empty_tables(hostile, no_documents):
    rows = evaluate_structure_rules(hostile).collect()
    assert len(rows) == 7 and all(row.distance is None for row in rows)
    assert {row.doc_id for row in rows if not row.kept} == {3, 4}
    assert evaluate_structure_rules(no_documents).count() == 0


def test_fit_query_plans_stay_small_with_many_dimensions(spark, monkeypatch):
    plan_sizes, stage_table = [], StagingArea.table

    def record_plan_size_and_stage(staging_area, df):
        plan_sizes.append(
            len(df._jdf.queryExecution().optimizedPlan().toJSON().split('"class"'))
        )
        return stage_table(staging_area, df)

    monkeypatch.setattr(StagingArea, "table", record_plan_size_and_stage)
    feature_exprs = (f"randn({i}) AS x{i}" for i in range(7))
    with StagingArea(spark) as staging_area:
        points_df = staging_area.table(
            spark.range(200).selectExpr("0L AS stratum", *feature_exprs)
        )
        assert (
            RobustCovariance([0.01] * 7, max_steps=1)
            .fit(points_df, staging_area)
            .count()
            == 1
        )
    assert max(plan_sizes) < 1_500, "operators and expressions in one plan"
