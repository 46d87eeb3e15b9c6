"""Campaign attribution and channel funnels for leads, meetings and opportunities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.operators import leads as lead
from leadlight.operators.leads import Cohort, filter_cohort_leads, filter_live_leads
from leadlight.operators.touches import with_touch_features, with_campaign_name
from leadlight.sources.tables import CrmTables


def attribute_leads_to_campaigns(crm: CrmTables, cohort: Cohort) -> DataFrame:
    """Attribute cohort leads and their outcomes to named campaigns by first and last touch."""
    outcomes = filter_cohort_leads(crm.leads, cohort).select(
        lead.lead_id(), lead.meeting(), lead.opportunity()
    )
    touches = with_campaign_name(crm.members, crm.campaigns)
    attributions = with_touch_features(outcomes, touches, crm.campaigns).selectExpr(
        "stack(2, 'first', first_campaign, 'last', last_campaign) AS (touch_rule, campaign_name)",
        "meeting",
        "opportunity",
    )
    return (
        attributions.filter(F.isnotnull("campaign_name"))
        .groupBy("touch_rule", "campaign_name")
        .agg(
            F.count("*").alias("leads"),
            F.sum("meeting").alias("meetings"),
            F.sum("opportunity").alias("opportunities"),
            F.avg("meeting").alias("meeting_rate"),
        )
    )


def channel_funnel(crm: CrmTables, time_zone: str = lead.SALES_TIME_ZONE) -> DataFrame:
    """Count live leads, touched leads, meetings and opportunities per local month and channel."""
    dated_leads = filter_live_leads(crm.leads).filter(F.isnotnull("created_date"))
    leads = dated_leads.select(
        lead.lead_id(),
        lead.local_month(time_zone),
        lead.original_referrer(),
        lead.meeting(),
        lead.opportunity(),
    )
    touched_ids = (
        with_campaign_name(crm.members, crm.campaigns)
        .selectExpr("lead_id AS touched")
        .distinct()
    )
    return (
        leads.join(touched_ids, F.col("lead_id") == F.col("touched"), "left")
        .groupBy("local_month", "original_referrer")
        .agg(
            F.count("*").alias("leads"),
            F.count("touched").alias("touched_leads"),
            F.sum("meeting").alias("meetings"),
            F.sum("opportunity").alias("opportunities"),
            F.avg("meeting").alias("meeting_rate"),
        )
    )
