"""Campaign touches, aggregated per lead.

First and last campaigns use min and max over (time, id, campaign) structs rather than windows.
These aggregate map-side, so a lead with millions of touches causes no skew, and aggregates from
separate batches can be merged. Campaign names, which may be long, are joined afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.operators.skew import fits_broadcast, lookup_join, salted_join

TOUCH_FEATURES = ("campaign_touches", "first_campaign", "last_campaign")


def with_campaign_name(
    members: DataFrame, campaigns: DataFrame, is_small: bool | None = None
) -> DataFrame:
    """Add `campaign_name` to each touch, dropping touches with no matching campaign.

    The lookup's size is estimated unless `is_small` supplies the result of `fits_broadcast`.
    """
    names = campaigns.selectExpr("id AS campaign_id", "name AS campaign_name")
    return lookup_join(members, names, "campaign_id", is_small=is_small)


def touch_totals(touches: DataFrame) -> DataFrame:
    """Return each lead's touch count, and its first and last touch with a non-null campaign name.

    Touches are ordered by `created_date` (nulls last), then by `id`.
    """
    is_undated = F.isnull("created_date").alias("undated")
    touch = F.when(
        F.isnotnull("campaign_name"),
        F.struct(is_undated, "created_date", "id", "campaign_id"),
    )
    return touches.groupBy("lead_id").agg(
        F.count("*").alias("campaign_touches"),
        F.min(touch).alias("first_touch"),
        F.max(touch).alias("last_touch"),
    )


def merge_touch_totals(totals: DataFrame) -> DataFrame:
    """Merge partial `touch_totals` aggregates into one row per lead."""
    return totals.groupBy("lead_id").agg(
        F.sum("campaign_touches").alias("campaign_touches"),
        F.min("first_touch").alias("first_touch"),
        F.max("last_touch").alias("last_touch"),
    )


def name_campaigns(
    totals: DataFrame, campaigns: DataFrame, is_small: bool | None = None
) -> DataFrame:
    """Add the `first_campaign` and `last_campaign` names to per-lead touch totals.

    The size of `campaigns` is estimated unless `is_small` supplies the result of `fits_broadcast`.
    """
    if is_small is None:
        is_small = fits_broadcast(campaigns)
    for prefix in ("first", "last"):
        names = campaigns.selectExpr("id AS campaign_id", f"name AS {prefix}_campaign")
        keyed = totals.withColumn("campaign_id", F.col(f"{prefix}_touch.campaign_id"))
        totals = lookup_join(keyed, names, "campaign_id", "left", is_small).drop(
            "campaign_id"
        )
    return totals


def with_touch_features(
    leads: DataFrame, touches: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add the three touch features to each lead; all are null for a lead without touches."""
    totals = touch_totals(touches.filter(F.isnotnull("lead_id")))
    enriched = name_campaigns(leads.join(totals, "lead_id", "left"), campaigns)
    return enriched.drop("first_touch", "last_touch")


def with_first_and_last_campaign(members: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the lead's first and last campaign to every touch with a matching campaign.

    Touches with a null `lead_id` are grouped as a single lead.
    """
    touches = with_campaign_name(members, campaigns)
    totals = name_campaigns(touch_totals(touches), campaigns)
    lead_campaigns = totals.select("lead_id", "first_campaign", "last_campaign")
    member_touches = touches.selectExpr("id AS member_id", "lead_id", "campaign_name")
    return salted_join(member_touches, lead_campaigns, "lead_id", "left")


def filter_early_touches(touches: DataFrame, leads: DataFrame, hours: int) -> DataFrame:
    """Return touches dated strictly before their lead's creation time plus `hours`."""
    cutoff = F.col("created_date") + F.make_dt_interval(hours=F.lit(hours))
    lead_cutoffs = leads.select("lead_id", cutoff.alias("deadline"))
    valid_touches = touches.dropna(subset=["lead_id", "created_date"])
    early_touches = salted_join(valid_touches, lead_cutoffs, "lead_id").filter(
        "created_date < deadline"
    )
    return early_touches.drop("deadline")
