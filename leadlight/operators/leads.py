"""Cohorts and row-level filters, labels and attributes for CRM leads."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlight.functions.expressions import flag, utc_timestamp_literal
from leadlight.functions.geography import clean_country, clean_postal_code, clean_state
from leadlight.functions.referrers import referrer_bucket

SALES_TIME_ZONE = "America/Los_Angeles"


def add_months(day: date, months: int) -> date:
    """Return the first day of the month that is `months` after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Cohort:
    """A range of local calendar months starting `months_back` before the month of `as_of` (UTC).

    The default excludes the last three months, whose leads may still book a meeting.
    """

    as_of: datetime
    months_back: int = 15
    months: int = 12
    time_zone: str = SALES_TIME_ZONE

    @property
    def run_month(self) -> date:
        """The first day of the local month of `as_of`."""
        local_time = self.as_of.replace(tzinfo=UTC).astimezone(ZoneInfo(self.time_zone))
        return local_time.date().replace(day=1)

    @property
    def local_months(self) -> list[date]:
        """The first day of each month in the cohort."""
        return [
            add_months(self.run_month, i - self.months_back) for i in range(self.months)
        ]

    @property
    def start(self) -> datetime:
        """The cohort's inclusive start time, in UTC."""
        return self._midnight(-self.months_back)

    @property
    def end(self) -> datetime:
        """The cohort's exclusive end time, in UTC."""
        return self._midnight(self.months - self.months_back)

    def earlier(self, months: int) -> "Cohort":
        """Return the cohort for a mid-month run `months` before this one."""
        day = add_months(self.run_month, -months).replace(day=15)
        return replace(self, as_of=datetime.combine(day, time(12)))

    def newer(self) -> "Cohort":
        """Return a cohort of the months after this one, up to and including that of `as_of`."""
        months_back = self.months_back - self.months
        return replace(self, months_back=months_back, months=months_back + 1)

    def contains(self, timestamp: Column) -> Column:
        """Check if a UTC timestamp is in the cohort. Literal bounds allow predicate pushdown."""
        return (timestamp >= utc_timestamp_literal(self.start)) & (
            timestamp < utc_timestamp_literal(self.end)
        )

    def _midnight(self, month_offset: int) -> datetime:
        day = add_months(self.run_month, month_offset)
        local_time = datetime.combine(day, time(), ZoneInfo(self.time_zone))
        return local_time.astimezone(UTC).replace(tzinfo=None)


def filter_live_leads(leads: DataFrame) -> DataFrame:
    """Return non-deleted leads. Rows with a null `is_deleted` are also dropped."""
    return leads.filter(~F.col("is_deleted"))


def filter_cohort_leads(leads: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the live leads created within the cohort's date range."""
    return filter_live_leads(leads).filter(cohort.contains(F.col("created_date")))


def lead_id() -> Column:
    """Alias the CRM `id` to `lead_id`, the join key used by every other table."""
    return F.col("id").alias("lead_id")


def local_month(time_zone: str = SALES_TIME_ZONE) -> Column:
    """Return the first day of the local month in which the lead was created."""
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "created_date")
    return F.trunc(local_time.cast("date"), "month").alias("local_month")


def meeting() -> Column:
    """Return the 0/1 label for whether the lead booked an introductory meeting."""
    return flag(F.col("intro_meeting")).alias("meeting")


def opportunity() -> Column:
    """Return the 0/1 label for whether the lead converted to an opportunity."""
    return flag(F.isnotnull("converted_opportunity_id")).alias("opportunity")


def engagement_features() -> list[Column]:
    """Return the lead's four 0/1 acquisition flags, department and source type."""
    return [
        flag(F.col("lead_group") == "Inbound").alias("inbound"),
        flag(F.col("form_fillout")).alias("inbound_form"),
        flag(F.isnotnull("search_text")).alias("search_phrase"),
        flag(F.col("content_download")).alias("content_downloaded"),
        F.lower("department").alias("department"),
        F.col("source_type"),
    ]


def original_referrer() -> Column:
    """Return the marketing channel that originally referred the lead."""
    return referrer_bucket(F.col("referrer_url")).alias("original_referrer")


def country() -> Column:
    """Return the lead's cleaned country, preferring self-reported over inferred values."""
    sources = map(F.col, ("country", "inferred_country", "tracked_country"))
    return clean_country(*sources).alias("country")


def state() -> Column:
    """Return the lead's two-letter state code, preferring self-reported over inferred values."""
    return clean_state(*map(F.col, ("state", "inferred_state", "tracked_state"))).alias(
        "state"
    )


def postal_code() -> Column:
    """Return the lead's validated or repaired postal code."""
    reported = F.col("postal_code")
    inferred = F.col("inferred_postal_code")
    return clean_postal_code(reported, inferred, country()).alias("postal_code")
