"""Queries over the CRM tables: cleaned attributes, companies, touches and the feature table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.functions.companies import clean_company_name, company_key
from leadlight.functions.referrers import CHANNEL_RULES, referrer_bucket
from leadlight.functions.titles import title_function, title_seniority
from leadlight.operators import leads as lead
from leadlight.operators.companies import (
    COMPANY_ATTRIBUTES,
    build_contacts,
    with_company_features,
)
from leadlight.operators.features import build_point_in_time_features
from leadlight.operators.leads import Cohort, filter_cohort_leads, filter_live_leads
from leadlight.operators.marketing import channel_funnel, attribute_leads_to_campaigns
from leadlight.operators.sketches import (
    estimate_campaign_reach,
    find_frequent_companies,
)
from leadlight.operators.touches import (
    TOUCH_FEATURES,
    with_touch_features,
    with_campaign_name,
    with_first_and_last_campaign,
)
from leadlight.plans import features as jobs
from leadlight.queries import AS_OF
from leadlight.runtime import new_scratch_path
from leadlight.sources.tables import read_crm, read_table

COHORT = Cohort(AS_OF)


def _select_lead_columns(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    return read_table(spark, data_dir, "crm_leads").select(lead.lead_id(), *columns)


def cohort_outcomes(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Return the training cohort's non-deleted leads with their meeting and opportunity labels."""
    return filter_cohort_leads(read_table(spark, data_dir, "crm_leads"), cohort).select(
        lead.lead_id(),
        "created_date",
        lead.local_month(cohort.time_zone),
        lead.meeting(),
        lead.opportunity(),
    )


def engagement_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's inbound, form, search and download flags, department and source type."""
    return _select_lead_columns(spark, data_dir, *lead.engagement_features())


def title_seniority_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's founder, president, C-level and vice president flags."""
    return _select_lead_columns(spark, data_dir, *title_seniority(F.col("title")))


def title_function_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's flags for ten job functions."""
    return _select_lead_columns(spark, data_dir, *title_function(F.col("title")))


def clean_country_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's normalised country and two-letter state code."""
    return _select_lead_columns(spark, data_dir, lead.country(), lead.state())


def clean_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's validated or repaired postal code."""
    return _select_lead_columns(spark, data_dir, lead.postal_code())


def referrer_channel(
    spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str]] = CHANNEL_RULES
) -> DataFrame:
    """Map each lead's referrer URL to a marketing channel using the first match in `rules`."""
    channel = referrer_bucket(F.col("referrer_url"), rules)
    return _select_lead_columns(spark, data_dir, channel.alias("original_referrer"))


def company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's normalised company name and the key shared by its spelling variants."""
    company = F.col("company")
    name = clean_company_name(company)
    key = company_key(company)
    return _select_lead_columns(
        spark, data_dir, name.alias("clean_name"), key.alias("company_key")
    )


def newest_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lead creation timestamp as a freshness check on the CRM snapshot."""
    leads = read_table(spark, data_dir, "crm_leads")
    return leads.agg(F.max("created_date").alias("newest_created"))


def touch_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each touch that matches a campaign, with its lead's first and last campaign."""
    members = read_table(spark, data_dir, "campaign_members")
    campaigns = read_table(spark, data_dir, "campaigns")
    return with_first_and_last_campaign(members, campaigns)


def lead_touch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the touch count and the first and last campaign for each non-deleted lead."""
    crm = read_crm(spark, data_dir)
    leads = filter_live_leads(crm.leads).select(lead.lead_id())
    return with_touch_features(
        leads, with_campaign_name(crm.members, crm.campaigns), crm.campaigns
    )


def company_contact_order(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Number the cohort's leads within each company in order of creation."""
    leads = build_contacts(
        filter_cohort_leads(read_table(spark, data_dir, "crm_leads"), cohort)
    )
    numbered = with_company_features(leads, attributes=())
    return numbered.select("lead_id", "company_key", "nth_contact")


def company_backfill(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Return each cohort lead with its company's earliest non-null location, type and size."""
    leads = build_contacts(
        filter_cohort_leads(read_table(spark, data_dir, "crm_leads"), cohort)
    )
    return with_company_features(leads).select("lead_id", *COMPANY_ATTRIBUTES)


def point_in_time_features(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Build touch and company features using only data available a day after lead creation."""
    features = build_point_in_time_features(read_crm(spark, data_dir), cohort)
    return features.select(
        "lead_id", "meeting", *TOUCH_FEATURES, "nth_contact", *COMPANY_ATTRIBUTES
    )


def campaign_attribution(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Attribute cohort leads, meetings and opportunities to campaigns by first and last touch."""
    return attribute_leads_to_campaigns(read_crm(spark, data_dir), cohort)


def monthly_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads, touched leads, meetings and opportunities by creation month and channel."""
    return channel_funnel(read_crm(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct leads and companies that each campaign reached."""
    return estimate_campaign_reach(read_crm(spark, data_dir))


def approx_heavy_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company names, mostly placeholders, that are frequent enough to skew features."""
    return find_frequent_companies(read_table(spark, data_dir, "crm_leads"))


def crm_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a validated snapshot of the CRM tables and count rows that fail data quality checks."""
    return jobs.snapshot_crm(spark, data_dir, new_scratch_path(spark, "crm-snapshot"))


def lead_feature_table(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Build and write the 38-column feature table, and return the stored result."""
    return jobs.build_feature_table(
        spark, data_dir, new_scratch_path(spark, "features"), cohort
    )


def feature_table_monthly_merge(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Write last month's feature table, merge in this month's and return each lead's change type."""
    table_path = new_scratch_path(spark, "features")
    jobs.build_feature_table(spark, data_dir, table_path, cohort.earlier(1))
    return jobs.advance_feature_table(spark, data_dir, table_path, cohort)


def feature_history_rebuild(
    spark: SparkSession, data_dir: str, cohort: Cohort = COHORT, runs: int = 6
) -> DataFrame:
    """Backfill the feature tables for the last `runs` monthly runs."""
    cohorts = [cohort.earlier(months) for months in reversed(range(runs))]
    output = new_scratch_path(spark, "feature-history")
    return jobs.rebuild_feature_history(spark, data_dir, output, cohorts)
