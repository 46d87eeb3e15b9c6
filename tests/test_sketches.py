"""Test that approximate results stay within their stated error bounds."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlight.operators.sketches import TIER_PERCENTILES, find_frequent_companies
from leadlight.queries import crm, crm_sql, evaluation, evaluation_sql, monitoring
from leadlight.sources.tables import read_table
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_auc(spark, data_dir):
    exact = to_sorted_tuples(run_sql(evaluation_sql.EXACT_MODEL_AUC, data_dir))
    expected = [(*counts, pytest.approx(auc, abs=0.001)) for *counts, auc in exact]
    assert to_sorted_tuples(evaluation.approx_model_auc(spark, data_dir)) == expected


def test_approx_roc_points(spark, data_dir):
    actual = (
        evaluation.approx_roc_points(spark, data_dir)
        .toPandas()
        .sort_values("fpr_percent")
    )
    exact = (
        run_sql(evaluation_sql.ROC_CURVES, data_dir).to_pandas().sort_values("point_no")
    )
    for model_name, curve in exact.groupby("model_name"):
        points = actual[actual["model_name"] == model_name]
        assert points["fpr_percent"].tolist() == list(range(1, 100))
        assert (
            points["tpr"].is_monotonic_increasing and points["tpr"].between(0, 1).all()
        )
        lower_bound, upper_bound = (
            np.interp(points["fpr_percent"] / 100 + offset, curve["fpr"], curve["tpr"])
            + offset
            for offset in (-0.001, 0.001)
        )
        assert points["tpr"].between(lower_bound, upper_bound).all()


def test_approx_monthly_quantiles(spark, data_dir):
    scores_sql = """SELECT date_trunc('month', created_at)::DATE, list(score) FROM score_log
               WHERE created_at IS NOT NULL AND score BETWEEN 0 AND 1 GROUP BY ALL"""
    scores_by_month = {
        month: np.array(scores)
        for month, scores in to_sorted_tuples(run_sql(scores_sql, data_dir))
    }
    actual = monitoring.approx_score_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        product(scores_by_month, TIER_PERCENTILES)
    )
    for month, percentile, count, score in actual:
        scores = scores_by_month[month]
        assert count == len(scores) and score in scores
        assert (scores < score).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (scores <= score).sum() >= (percentile / 100 - 0.001) * count - 1


def test_sampling_finds_all_frequent_companies(spark, large_data):
    leads_df = read_table(spark, large_data, "crm_leads")
    replicated_df = leads_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(10)))
    )
    exact = to_sorted_tuples(run_sql(crm_sql.HEAVY_COMPANIES, large_data))
    assert to_sorted_tuples(find_frequent_companies(replicated_df)) == [
        (name, 10 * n, 10 * total) for name, n, total in exact
    ]


def test_approx_campaign_reach(spark, data_dir):
    exact = to_sorted_tuples(run_sql(crm_sql.EXACT_CAMPAIGN_REACH, data_dir))
    expected = {row[:3]: pytest.approx(row[3:], rel=0.03) for row in exact}
    actual = to_sorted_tuples(crm.approx_campaign_reach(spark, data_dir))
    assert {row[:3]: row[3:] for row in actual} == expected
