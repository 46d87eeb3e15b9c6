"""Tests for the evaluation and monitoring queries against hand-computed values for five leads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadlight.functions.referrers import referrer_bucket
from leadlight.functions.titles import title_function, title_seniority
from leadlight.queries import evaluation, monitoring, preparation
from tests.support import alike, make_dataframe, to_sorted_tuples, write_tables

# Label and score for each lead. Of the six positive-negative pairs, four are ranked correctly
# and one is tied, so the AUC is 4.5 / 6.
LEADS = {"a": (1, 0.9), "b": (0, 0.7), "c": (1, 0.4), "d": (0, 0.4), "e": (0, 0.1)}
MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)

WORKED_EXAMPLES = {
    evaluation.classify_predictions: (
        "lead_id, predicted, meeting",
        [("a", 1, 1), ("b", 1, 0), ("c", 0, 1), ("d", 0, 0), ("e", 0, 0)],
    ),
    evaluation.confusion_statistics: (
        "positive_label, tp, fp, fn, tn, accuracy, kappa, sensitivity, ppv",
        [
            (0, 2, 1, 1, 1, 0.6, 1 / 6, 2 / 3, 2 / 3),
            (1, 1, 1, 1, 2, 0.6, 1 / 6, 0.5, 0.5),
        ],
    ),
    evaluation.roc_curves: (
        "point_no, cutoff, tp, fp",
        [
            (0, None, 0, 0),
            (1, 0.9, 1, 0),
            (2, 0.7, 1, 1),
            (3, 0.4, 2, 2),
            (4, 0.1, 2, 3),
        ],
    ),
    evaluation.best_cutoffs: ("cutoff", [(0.9,)]),
    evaluation.model_auc_comparison: ("auc", [(0.75,)]),
    evaluation.score_decile_lift: (
        "decile, meetings",
        [(1, 1), (3, 0), (5, 1), (7, 0), (9, 0)],
    ),
    monitoring.company_rollup: ("leads, meetings, best_lead_id", [(5, 2, "a")]),
    monitoring.top_leads_by_country: ("lead_id, place", [("b", 1), ("d", 2), ("e", 3)]),
    monitoring.leads_due_for_scoring: ("lead_id, reason", [("b", "touched_since")]),
    monitoring.rescore_changes: (
        "lead_id, previous_score, crossed",
        [("a", 0.45, "up")],
    ),
    monitoring.score_calibration: (
        "band, leads, meetings, brier",
        [(1, 1, 0, 0.01), (4, 3, 2, (0.55**2 + 0.6**2 + 0.4**2) / 3), (7, 1, 0, 0.49)],
    ),
    monitoring.logged_auc_by_batch: (
        "batch_no, mean_score, auc",
        [(1, 0.45, None), (2, 0.5, 0.75)],
    ),
    # The share of vice presidents drops from 1/2 to 1/4, so PSI = (ln 2 + ln 1.5) / 4.
    monitoring.feature_drift: ("max(psi)", [(0.2746530721670274,)]),
}


@pytest.fixture(scope="module")
def five_leads(tmp_path_factory):
    base_lead = {"is_deleted": False, "company": "Acme", "country": "France"}
    logged_scores = [
        ("a", 0.45, 1),
        *((lead_id, score, 2) for lead_id, (_, score) in LEADS.items()),
    ]
    base_prediction = {"model_name": "m", "link": "identity"}
    return write_tables(
        tmp_path_factory.mktemp("five"),
        crm_leads=[
            base_lead | {"id": lead_id, "intro_meeting": label == 1}
            for lead_id, (label, _) in LEADS.items()
        ],
        campaign_members=[{"id": "t", "lead_id": "b", "created_date": JUNE}],
        trial_predictions=[
            base_prediction | {"lead_id": lead_id, "raw_score": score}
            for lead_id, (_, score) in LEADS.items()
        ],
        score_log=[
            {
                "id": n,
                "lead_id": lead_id,
                "score": score,
                "batch_no": batch_no,
                "created_at": MAY,
            }
            for n, (lead_id, score, batch_no) in enumerate(logged_scores)
        ],
        training_leads=[{"lead_id": str(n), "vp": n} for n in range(2)],
        scoring_feed=[
            {"feed_id": n, "payload": f'{{"lead_id": "{n}", "vp": {n // 3}}}'}
            for n in range(4)
        ],
    )


@pytest.mark.parametrize("query", WORKED_EXAMPLES, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_values(spark, five_leads, query):
    columns, expected = WORKED_EXAMPLES[query]
    actual = to_sorted_tuples(
        query(spark, five_leads).selectExpr(*columns.split(", ")).distinct()
    )
    assert alike(actual, expected), actual


def test_title_keywords_set_only_expected_flags(spark):
    expected_flags = {
        "Co-Founder": {"founder"},
        "President": {"president"},
        "Vice President": {"vp"},
        "Chief Technical Officer": {"cto"},
        "Chief Executive Officer": {"ceo"},
        "Chief Financial Officer": {"cfo"},
        "Chief Operational Officer": {"coo"},
        "Chief Information Officer": {"cio"},
        "Chief Marketing Officer": {"cmo"},
        "CTO CEO CFO COO CIO CMO VP": {"cto", "ceo", "cfo", "coo", "cio", "cmo", "vp"},
        "Director": {"director", "cto"},
        "Data Scientist": {"data_scientict"},
        "Engineer": {"engineer_developer"},
        "Web DEVELOPER": {"engineer_developer"},
        "Head of Intelligence": {"business_intelligence"},
    }
    for keyword in (
        "Analyst",
        "Consultant",
        "Product",
        "Architect",
        "Manager",
        "Technology",
    ):
        expected_flags[keyword] = {keyword.lower()}
    flag_columns = [*title_seniority(F.col("title")), *title_function(F.col("title"))]
    for row in (
        make_dataframe(spark, "title string", zip(expected_flags))
        .select("title", *flag_columns)
        .collect()
    ):
        assert {
            name for name, value in row.asDict().items() if value == 1
        } == expected_flags[row.title]


def test_referrer_bucket_maps_urls_to_channels(spark):
    # Synthetic URLs.
    expected_channels = {
        "http://google.example/?q=quora": "Google",
        "http://ownsite.example": "Ownsite",
        "http://quora.example": "Quora",
        "http://laws.example/linkedin": "AWS",
        "http://linkedin.example": "LinkedIn",
        "http://techcrunch.example": "Techcrunch",
        "http://snowplowanalytics.example": "Snowplow",
        "http://getapp.example": "Getapp",
        "http://Google.example": "Other",
    }
    urls_df = make_dataframe(spark, "url string", zip(expected_channels))
    assert (
        dict(to_sorted_tuples(urls_df.select("url", referrer_bucket(F.col("url")))))
        == expected_channels
    )


def test_correlation_significance_matches_t_test(spark, small_data):
    results = preparation.correlation_significance(spark, small_data).dropna().collect()
    assert {row.significant for row in results} == {True, False}
    for row in results:
        assert row.t == pytest.approx(row.r * ((row.n - 2) / (1 - row.r**2)) ** 0.5)
        # With about 300 degrees of freedom, the two-sided 1% critical value of t is 2.59.
        assert row.significant == (abs(row.t) > 2.59) or abs(abs(row.t) - 2.59) < 0.01
