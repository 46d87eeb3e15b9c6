"""Company features and aggregates over leads grouped by name key, in creation time and ID order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.functions.companies import company_key
from leadlight.functions.expressions import utc_timestamp_literal
from leadlight.operators import leads as lead
from leadlight.operators.skew import (
    WindowMeasure,
    SlicePlan,
    first_non_null,
    with_window_measures,
    position,
    plan_range_slices,
)

COMPANY_ATTRIBUTES = (
    "postal_code",
    "state",
    "country",
    "company_type",
    "number_of_employees",
)
CONTACT_ORDER = ("created_date", "lead_id")
_CONTACT_ORDER_NULLS_LAST = ("undated", *CONTACT_ORDER)


def build_contacts(leads_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each CRM lead with its company key, cleaned company attributes and `extra_cols`."""
    return leads_df.select(
        lead.lead_id(),
        "created_date",
        company_key(F.col("company")).alias("company_key"),
        lead.postal_code(),
        lead.state(),
        lead.country(),
        "company_type",
        "number_of_employees",
        *extra_cols,
    )


def with_company_features(
    df: DataFrame,
    attributes: Sequence[str] = COMPANY_ATTRIBUTES,
    *,
    look_ahead: bool = True,
    slices: SlicePlan | None = None,
) -> DataFrame:
    """Number contacts per company and overwrite `attributes` with its first non-null values.

    Contacts with a null company key form one group, and null dates sort last. Without
    `look_ahead`, values come only from the current and preceding contacts. Passing `slices`
    from `compute_company_slices`, which uses look-ahead, means the input is scanned only once.
    """
    measures = _company_measures(attributes, look_ahead)
    numbered_df = with_window_measures(
        _mark_undated(df),
        ["company_key"],
        _CONTACT_ORDER_NULLS_LAST,
        slices,
        **measures,
    )
    return numbered_df.drop("undated")


def compute_company_slices(
    df: DataFrame, periods: Sequence[tuple[datetime, datetime]]
) -> list[SlicePlan]:
    """Compute a slice plan for `with_company_features` for each UTC (start, end) period."""
    created = F.col("created_date")
    ranges = [
        (created >= utc_timestamp_literal(start), created >= utc_timestamp_literal(end))
        for start, end in periods
    ]
    measures = _company_measures(COMPANY_ATTRIBUTES, look_ahead=True)
    return plan_range_slices(
        _mark_undated(df),
        ["company_key"],
        _CONTACT_ORDER_NULLS_LAST,
        ranges,
        **measures,
    )


def compute_company_totals(df: DataFrame) -> DataFrame:
    """Aggregate each company's contact count, first contact and first non-null attributes.

    Each attribute includes the creation date and ID of the lead that supplied it.
    """
    attribute_structs = [
        F.when(
            F.isnotnull(name), F.struct(*CONTACT_ORDER, F.col(name).alias("value"))
        ).alias(name)
        for name in COMPANY_ATTRIBUTES
    ]
    first_lead = F.struct(*CONTACT_ORDER).alias("first_lead")
    per_lead_df = df.select(
        "company_key", F.lit(1).alias("leads"), first_lead, *attribute_structs
    )
    return merge_company_totals(per_lead_df)


def merge_company_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `compute_company_totals` into one row per company."""
    earliest = [F.min(name).alias(name) for name in ("first_lead", *COMPANY_ATTRIBUTES)]
    return totals.groupBy("company_key").agg(F.sum("leads").alias("leads"), *earliest)


def with_company_profile(totals: DataFrame) -> DataFrame:
    """Extract `first_lead_id` and the first non-null attributes from each company's totals."""
    values = {name: F.col(f"{name}.value") for name in COMPANY_ATTRIBUTES}
    return totals.withColumns({"first_lead_id": F.col("first_lead.lead_id"), **values})


def roll_up_companies(leads_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Aggregate live leads into each company's most common spelling, outcomes and top-scored lead.

    `scores_df` must have one row per lead. Leads are pre-aggregated by spelling, so each spelling
    is normalised once and a large company contributes only a few rows to the second shuffle.
    """
    named_leads_df = lead.filter_live_leads(leads_df).filter(F.isnotnull("company"))
    rank_key = F.struct((-F.col("score")).alias("rank"), "score", "lead_id")
    spellings_df = (
        named_leads_df.select(lead.lead_id(), "company", lead.meeting())
        .join(scores_df.select("lead_id", "score"), "lead_id", "left")
        .groupBy("company")
        .agg(
            F.count("*").alias("leads"),
            F.sum("meeting").alias("meetings"),
            F.min(F.when(F.isnotnull("score"), rank_key)).alias("best"),
        )
    )
    return spellings_df.groupBy(company_key(F.col("company")).alias("company_key")).agg(
        F.min_by("company", F.struct(-F.col("leads"), "company")).alias("usual_name"),
        F.count("*").alias("spellings"),
        F.sum("leads").alias("leads"),
        F.sum("meetings").alias("meetings"),
        F.min("best")["score"].alias("best_score"),
        F.min("best")["lead_id"].alias("best_lead_id"),
    )


def _mark_undated(df: DataFrame) -> DataFrame:
    return df.withColumn("undated", F.isnull("created_date"))


def _company_measures(
    attributes: Sequence[str], look_ahead: bool
) -> dict[str, WindowMeasure]:
    earliest = {
        name: first_non_null(name, look_ahead=look_ahead) for name in attributes
    }
    return {"nth_contact": position(), **earliest}
