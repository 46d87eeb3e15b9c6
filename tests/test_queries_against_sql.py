"""Compare each SQL-expressible query with its reference SQL on typical and edge-case data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from leadlight.queries import (
    crm,
    crm_sql,
    evaluation,
    evaluation_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    crm.cohort_outcomes: crm_sql.COHORT_OUTCOMES,
    crm.engagement_attributes: crm_sql.ENGAGEMENT_ATTRIBUTES,
    crm.title_seniority_flags: crm_sql.TITLE_SENIORITY_FLAGS,
    crm.title_function_flags: crm_sql.TITLE_FUNCTION_FLAGS,
    crm.clean_country_state: crm_sql.CLEAN_COUNTRY_STATE,
    crm.clean_postal_code: crm_sql.CLEAN_POSTAL_CODE,
    crm.referrer_channel: crm_sql.REFERRER_CHANNEL,
    crm.company_keys: crm_sql.COMPANY_KEYS,
    crm.newest_lead_time: crm_sql.NEWEST_LEAD_TIME,
    crm.touch_first_last: crm_sql.TOUCH_FIRST_LAST,
    crm.lead_touch_summary: crm_sql.LEAD_TOUCH_SUMMARY,
    crm.company_contact_order: crm_sql.COMPANY_CONTACT_ORDER,
    crm.company_backfill: crm_sql.COMPANY_BACKFILL,
    crm.point_in_time_features: crm_sql.POINT_IN_TIME_FEATURES,
    crm.campaign_attribution: crm_sql.CAMPAIGN_ATTRIBUTION,
    crm.monthly_channel_funnel: crm_sql.MONTHLY_CHANNEL_FUNNEL,
    crm.approx_heavy_companies: crm_sql.HEAVY_COMPANIES,
    crm.crm_snapshot_load: crm_sql.CRM_QUALITY,
    crm.lead_feature_table: crm_sql.LEAD_FEATURE_TABLE,
    crm.feature_table_monthly_merge: crm_sql.MONTHLY_FEATURE_CHANGES,
    crm.feature_history_rebuild: crm_sql.FEATURE_HISTORY,
    preparation.training_csv_export: preparation_sql.EXPORTED_TRAINING_LEADS,
    preparation.training_csv_read: preparation_sql.ACCEPTED_CSV_LINES,
    preparation.training_csv_columns: preparation_sql.CSV_COLUMN_PROFILE,
    preparation.complete_cases: preparation_sql.COMPLETE_CASES,
    preparation.train_test_split: preparation_sql.TRAIN_TEST_SPLIT,
    preparation.factor_levels: preparation_sql.FACTOR_LEVELS,
    preparation.design_matrix: preparation_sql.DESIGN_MATRIX,
    preparation.near_zero_variance: preparation_sql.NEAR_ZERO_VARIANCE,
    preparation.feature_correlations: preparation_sql.FEATURE_CORRELATIONS,
    preparation.drop_correlated_features: preparation_sql.CORRELATED_FEATURE_VERDICTS,
    preparation.selected_design_matrix: preparation_sql.SELECTED_DESIGN_MATRIX,
    models.bayes_model_publish: models_sql.BAYES_PARAMETERS,
    models.bayes_holdout_scores: models_sql.BAYES_HOLDOUT_SCORES,
    models.bayes_opportunity_scores: models_sql.BAYES_OPPORTUNITY_SCORES,
    models.bayes_cross_validation: models_sql.BAYES_CROSS_VALIDATION,
    models.bayes_time_backtest: models_sql.BAYES_TIME_BACKTEST,
    models.bayes_leakage_check: models_sql.QUALITY_WITH_AND_WITHOUT_HINDSIGHT,
    models.bayes_score_reasons: models_sql.BAYES_SCORE_REASONS,
    evaluation.classify_predictions: evaluation_sql.CLASSIFIED_PREDICTIONS,
    evaluation.confusion_statistics: evaluation_sql.CONFUSION_STATISTICS,
    evaluation.roc_curves: evaluation_sql.ROC_CURVES,
    evaluation.best_cutoffs: evaluation_sql.BEST_CUTOFFS,
    evaluation.model_auc_comparison: evaluation_sql.MODEL_AUC_COMPARISON,
    evaluation.score_decile_lift: evaluation_sql.SCORE_DECILE_LIFT,
    monitoring.company_rollup: monitoring_sql.COMPANY_ROLLUP,
    monitoring.top_leads_by_country: monitoring_sql.TOP_LEADS_BY_COUNTRY,
    monitoring.leads_due_for_scoring: monitoring_sql.LEADS_DUE_FOR_SCORING,
    monitoring.rescore_changes: monitoring_sql.RESCORE_CHANGES,
    monitoring.score_calibration: monitoring_sql.SCORE_CALIBRATION,
    monitoring.logged_auc_by_batch: monitoring_sql.LOGGED_AUC_BY_BATCH,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    streams.stream_feed_scoring: streams_sql.FEED_RECORD_SCORES,
    models.model_refresh_promotion: models_sql.CURRENT_AGAINST_CANDIDATE,
    streams.stream_reply_latest_scores: streams_sql.LATEST_REPLY_SCORES,
    streams.stream_touch_summary: streams_sql.TOUCHES_PER_LEAD,
    streams.stream_company_profiles: streams_sql.COMPANY_PROFILES,
    streams.stream_bayes_statistics: streams_sql.BAYES_PARAMETERS_OF_ALL_LEADS,
    streams.stream_daily_score_monitor: streams_sql.DAILY_SCORE_VOLUMES,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently as planning dominates small queries."""

    def run_query(query, data_dir):
        return query(spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["data"])
        )
        for case in cases
        if case["data"] == "awkward_data" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_query_matches_reference_sql(request, results, data, query):
    expected = run_sql(REFERENCE_SQL[query], request.getfixturevalue(data))
    assert expected.num_rows > 0
    assert_same_rows(results[query, data].result(), expected)
