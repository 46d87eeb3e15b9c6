"""Data quality checks that count CRM rows that will be dropped or yield degraded features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.sources.tables import CrmTables


def check_crm_quality(crm: CrmTables) -> DataFrame:
    """Return one row per table and check, with `failed_rows` and `total_rows` counts."""
    lead_report = _build_check_report(
        "crm_leads",
        crm.leads.withColumn("rows", F.lit(1)),
        not_live=~F.col("is_deleted").eqNullSafe(False),
        no_date=F.isnull("created_date"),
        no_company=F.isnull("company"),
        no_title=F.isnull("title"),
    )
    member_counts = crm.members.groupBy("id", "created_date").agg(
        F.count("*").alias("rows")
    )
    member_report = _unpivot_checks(
        "campaign_members",
        member_counts,
        repeated=F.sum(F.col("rows") - 1),
        no_date=F.sum(F.when(F.isnull("created_date"), F.col("rows"))),
    )
    campaign_report = _build_check_report(
        "campaigns",
        crm.campaigns.withColumn("rows", F.lit(1)),
        no_name=F.isnull("name"),
    )
    return (
        lead_report.union(member_report)
        .union(_count_orphaned_rows(crm.members, "lead_id", crm.leads, "unknown_lead"))
        .union(
            _count_orphaned_rows(
                crm.members, "campaign_id", crm.campaigns, "unknown_campaign"
            )
        )
        .union(campaign_report)
    )


def _count_orphaned_rows(
    members: DataFrame, foreign_key: str, parent_df: DataFrame, check_name: str
) -> DataFrame:
    """Count members with no parent row, pre-aggregating by key to avoid a skewed join."""
    counts = members.groupBy(foreign_key).agg(F.count("*").alias("rows"))
    joined = counts.join(
        parent_df.select("id"), F.col(foreign_key) == F.col("id"), "left"
    )
    return _build_check_report(
        "campaign_members", joined, **{check_name: F.isnull("id")}
    )


def _build_check_report(
    table: str, counts: DataFrame, **failure_conditions: Column
) -> DataFrame:
    aggs = {
        name: F.sum(F.when(cond, F.col("rows")))
        for name, cond in failure_conditions.items()
    }
    return _unpivot_checks(table, counts, **aggs)


def _unpivot_checks(
    table: str, counts: DataFrame, **failure_counts: Column
) -> DataFrame:
    aggs = {"total_rows": F.sum("rows"), **failure_counts}
    totals = counts.agg(
        *(F.coalesce(expr, F.lit(0)).alias(name) for name, expr in aggs.items())
    )
    checks = totals.unpivot(
        "total_rows", list(failure_counts), "check_name", "failed_rows"
    )
    table_name = F.lit(table).alias("table_name")
    return checks.select(table_name, "check_name", "failed_rows", "total_rows")
