"""Queries that monitor the score log and feature drift between training data and new leads."""

from pyspark.sql import DataFrame, SparkSession

from leadlight.operators import monitoring
from leadlight.operators.companies import roll_up_companies
from leadlight.operators.sketches import estimate_monthly_score_quantiles
from leadlight.queries.models import new_leads
from leadlight.queries.preparation import training_leads
from leadlight.sources.tables import read_table


def _read_leads_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "crm_leads"), read_table(
        spark, data_dir, "score_log"
    )


def company_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched company's most common name, outcomes and top lead by current score."""
    leads_df, score_log_df = _read_leads_and_log(spark, data_dir)
    return roll_up_companies(leads_df, monitoring.get_current_scores(score_log_df))


def top_leads_by_country(
    spark: SparkSession, data_dir: str, length: int = monitoring.CALL_LIST_LENGTH
) -> DataFrame:
    """Return each country's call list: its highest-scoring live leads with no meeting yet."""
    return monitoring.build_call_lists(*_read_leads_and_log(spark, data_dir), length)


def leads_due_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live leads to score in the next run, with the reason for each."""
    leads_df, score_log_df = _read_leads_and_log(spark, data_dir)
    return monitoring.find_leads_due_for_scoring(
        leads_df, read_table(spark, data_dir, "campaign_members"), score_log_df
    )


def rescore_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rescore with the lead's previous score and flag threshold crossings."""
    return monitoring.compute_score_changes(read_table(spark, data_dir, "score_log"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leads' first logged probabilities with the observed meeting rates."""
    return monitoring.compute_calibration(*_read_leads_and_log(spark, data_dir))


def logged_auc_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each batch's logged scores against the current CRM outcomes."""
    return monitoring.compute_batch_metrics(*_read_leads_and_log(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the logged scores, which sales uses to set lead tiers."""
    return estimate_monthly_score_quantiles(read_table(spark, data_dir, "score_log"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's population stability index (PSI) between training and new leads."""
    return monitoring.compute_population_stability(
        training_leads(spark, data_dir), new_leads(spark, data_dir)
    )
