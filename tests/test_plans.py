"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from leadlight.operators.features import build_lead_features
from leadlight.queries import crm, evaluation, models, monitoring, preparation
from leadlight.sources.tables import read_crm
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def session(spark):
    """Return a session whose plans show pushed filters and columns without truncation."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return verbose_session


def test_cohort_scan_uses_predicate_pushdown_and_column_pruning(session, small_data):
    plan = get_physical_plan(crm.company_contact_order(session, small_data))
    assert (
        "EqualTo(is_deleted,false)" in plan or "Not(EqualTo(is_deleted,true))" in plan
    )
    assert "GreaterThanOrEqual(created_date,2024-05-01T07:00)" in plan
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns <= {"id", "created_date", "is_deleted", "company"}


def test_feature_table_shuffles_leads_by_company_once(session, small_data):
    plan = get_physical_plan(
        build_lead_features(read_crm(session, small_data), crm.COHORT)
    )
    shuffle_inputs = re.findall(
        r"hashpartitioning\(company_key#\d+, _slice.*\n(.*)", plan
    )
    partial_aggregates = [node for node in shuffle_inputs if "partial_min_by" in node]
    assert (len(shuffle_inputs) - len(partial_aggregates), len(partial_aggregates)) == (
        1,
        1,
    )
    assert not re.search(r"hashpartitioning\(company_key#\d+, \d", plan)
    assert "partial_min" in plan
    assert "md5" not in plan, "the company key is computed once, before this plan"
    assert not re.search(r"partial_min\(.*campaign_name, campaign_name", plan)


@pytest.mark.parametrize(
    "query",
    [
        preparation.train_test_split,
        preparation.design_matrix,
        models.bayes_holdout_scores,
    ],
)
def test_splitting_encoding_and_scoring_do_not_shuffle(session, small_data, query):
    assert "Exchange" not in get_physical_plan(query(session, small_data))


def test_feed_is_parsed_once_per_record(session, small_data):
    assert (
        get_physical_plan(models.new_leads(session, small_data)).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        crm.touch_first_last,
        evaluation.roc_curves,
        evaluation.model_auc_comparison,
        monitoring.rescore_changes,
        preparation.near_zero_variance,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(
    session, small_data, query
):
    plan = get_physical_plan(query(session, small_data))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: build_lead_features(
            read_crm(spark, data_dir), crm.COHORT
        ),
        models.bayes_holdout_scores,
        models.bayes_score_reasons,
        preparation.design_matrix,
    ],
)
def test_codegen_method_size_stays_below_jit_limit(spark, small_data, query):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
    query_execution = query(no_aqe_session, small_data)._jdf.queryExecution()
    codegen_output = spark._jvm.PythonSQLUtils.explainString(query_execution, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8_000
