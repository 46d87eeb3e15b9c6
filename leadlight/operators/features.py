"""Build the feature table: one row per lead, with two labels and 35 predictors."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.functions.expressions import isolate_codegen
from leadlight.functions.titles import title_function, title_seniority
from leadlight.operators import leads as lead
from leadlight.operators.companies import (
    compute_company_slices,
    build_contacts,
    with_company_features,
)
from leadlight.operators.leads import Cohort, filter_cohort_leads, filter_live_leads
from leadlight.operators.skew import SlicePlan
from leadlight.operators.touches import (
    with_touch_features,
    filter_early_touches,
    with_campaign_name,
)
from leadlight.runtime import materialize
from leadlight.schema import FEATURE_TABLE
from leadlight.sources.tables import CrmTables


def build_row_level_features(leads: DataFrame) -> DataFrame:
    """Build the labels, row-level features and company key for each CRM lead."""
    title = F.col("title")
    return build_contacts(
        leads,
        lead.meeting(),
        lead.opportunity(),
        *title_seniority(title),
        *title_function(title),
        *lead.engagement_features(),
        isolate_codegen(lead.original_referrer()).alias("original_referrer"),
    )


def build_lead_features(
    crm: CrmTables, cohort: Cohort, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Build the 38 feature table columns, followed by `extra_cols`, for the cohort's live leads.

    Company features use cohort leads only, and touches are included regardless of date. Both can
    postdate the meeting; use `build_point_in_time_features` to avoid leaking future data.
    """
    leads = with_company_features(
        materialize(build_row_level_features(filter_cohort_leads(crm.leads, cohort)))
    )
    return _with_touches(leads, crm).select(*FEATURE_TABLE.names, *extra_cols)


def build_shared_features(crm: CrmTables, cohorts: Sequence[Cohort]) -> DataFrame:
    """Compute row-level and touch features once for reuse across several cohorts."""
    in_any_cohort = reduce(
        or_, (cohort.contains(F.col("created_date")) for cohort in cohorts)
    )
    return materialize(
        _with_touches(
            build_row_level_features(
                filter_live_leads(crm.leads).filter(in_any_cohort)
            ),
            crm,
        )
    )


def compute_cohort_slices(
    shared_features: DataFrame, cohorts: Sequence[Cohort]
) -> dict[Cohort, SlicePlan]:
    """Compute each cohort's slice plan for skewed company keys, processing all cohorts together."""
    periods = [(cohort.start, cohort.end) for cohort in cohorts]
    return dict(zip(cohorts, compute_company_slices(shared_features, periods)))


def build_cohort_features(
    shared_features: DataFrame, cohort: Cohort, slice_plan: SlicePlan | None = None
) -> DataFrame:
    """Build one cohort's feature table from the output of `build_shared_features`.

    Needs only a single scan when `slice_plan` is provided.
    """
    leads = shared_features.filter(cohort.contains(F.col("created_date")))
    return with_company_features(leads, slices=slice_plan).select(FEATURE_TABLE.names)


def with_current_features(crm: CrmTables, selected_leads: DataFrame) -> DataFrame:
    """Add the feature table columns to `selected_leads`, using all live leads for company features."""
    leads = with_company_features(
        materialize(build_row_level_features(filter_live_leads(crm.leads)))
    )
    features = _with_touches(leads.join(selected_leads, "lead_id"), crm)
    return features.select(*selected_leads.columns, *FEATURE_TABLE.names[1:])


def build_point_in_time_features(
    crm: CrmTables, cohort: Cohort, hours: int = 24
) -> DataFrame:
    """Build the feature table with touch and company features as of `hours` after lead creation."""
    leads = materialize(
        build_row_level_features(filter_cohort_leads(crm.leads, cohort))
    )
    touches = filter_early_touches(
        with_campaign_name(crm.members, crm.campaigns), leads, hours
    )
    features = with_touch_features(
        with_company_features(leads, look_ahead=False), touches, crm.campaigns
    )
    return features.select(FEATURE_TABLE.names)


def _with_touches(leads: DataFrame, crm: CrmTables) -> DataFrame:
    return with_touch_features(
        leads, with_campaign_name(crm.members, crm.campaigns), crm.campaigns
    )
