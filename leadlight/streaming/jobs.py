"""Structured Streaming job definitions.

Late data is never dropped: every summary uses only sum, min and max aggregates, which don't
depend on arrival order. State that grows with the number of leads is kept in stored tables rather
than in executor memory.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlight.models.bayes import (
    NaiveBayes,
    compute_class_statistics,
    merge_statistics,
)
from leadlight.models.store import ModelStore
from leadlight.operators import companies, touches
from leadlight.operators.leads import filter_live_leads
from leadlight.operators.monitoring import compute_daily_volumes, merge_daily_volumes
from leadlight.operators.skew import fits_broadcast
from leadlight.plans.replies import quarantine_entries
from leadlight.plans.scoring import quarantine_records
from leadlight.runtime import cached
from leadlight.schema import DEPLOYED_PREDICTORS, split_predictors_by_type
from leadlight.sources.feed import (
    QUARANTINE_COLUMNS,
    filter_accepted_records,
    parse_feed,
)
from leadlight.sources.replies import ENTRY_ORDER, accepted_entries, parse_replies
from leadlight.sources.stored import StoredTable
from leadlight.streaming.sinks import RunningSummary, start_foreach_batch


def score_arriving_leads(
    feed: DataFrame,
    output: str,
    store: ModelStore,
    model_name: str,
    quarantine: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one score per valid feed record, deduplicating across micro-batches.

    Each micro-batch appends a part without rewriting existing data. Compact the table between runs.
    """
    scored_df = store.load(model_name).score(parse_feed(feed))
    records = scored_df.select(
        "feed_id", "lead_id", "fetched_at", "score", *QUARANTINE_COLUMNS
    )

    def process_batch(batch_df: DataFrame, table: StoredTable, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_records(batch_df, quarantine)
            scores = filter_accepted_records(batch_df).distinct()
            if table.exists:
                # Ids increase over time, so Parquet min/max statistics skip most older scores.
                min_feed_id = batch_df.agg(F.min("feed_id")).first()[0]
                existing_scores = table.read().filter(F.col("feed_id") >= min_feed_id)
                scores = scores.join(existing_scores, "feed_id", "left_anti")
            table.append(scores, delivery=batch_id)

    return start_foreach_batch(records, output, process_batch, interval)


def keep_latest_scores(
    replies: DataFrame, output: str, quarantine: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each lead's latest score. A late-arriving older reply never overwrites a newer one."""

    def merge_scores(entries: DataFrame) -> DataFrame:
        return entries.groupBy("lead_id").agg(
            F.max("newest").alias("newest"), F.sum("times_scored").alias("times_scored")
        )

    columns = ["score", "batch_no", "times_scored"]
    summary = RunningSummary(
        "lead_id", columns, merge_scores, lambda df: df.select("*", "newest.*")
    )

    def process_batch(batch_df: DataFrame, table: StoredTable, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_entries(batch_df, quarantine)
            entries = accepted_entries(batch_df).select(
                "lead_id",
                F.struct(*ENTRY_ORDER, "score").alias("newest"),
                F.lit(1).alias("times_scored"),
            )
            summary.upsert(merge_scores(entries), table, batch_id)

    return start_foreach_batch(parse_replies(replies), output, process_batch, interval)


def keep_touch_summary(
    members: DataFrame, output: str, campaigns: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each lead's touch count and its first and last campaign.

    `campaigns` is static, so its broadcast size check runs once, when the stream starts.
    """
    can_broadcast = fits_broadcast(campaigns)
    add_campaign_names = partial(
        touches.name_campaigns, campaigns=campaigns, is_small=can_broadcast
    )
    summary = RunningSummary(
        "lead_id",
        touches.TOUCH_FEATURES,
        touches.merge_touch_totals,
        add_campaign_names,
    )

    def process_batch(batch_df: DataFrame, table: StoredTable, batch_id: int) -> None:
        matched_df = touches.with_campaign_name(
            batch_df.filter(F.isnotnull("lead_id")), campaigns, can_broadcast
        )
        summary.upsert(touches.touch_totals(matched_df), table, batch_id)

    return start_foreach_batch(members, output, process_batch, interval)


def keep_company_profiles(
    leads: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each company's lead count and earliest known attributes.

    Only live leads with a `created_date` are included.
    """
    contacts = companies.build_contacts(
        filter_live_leads(leads).dropna(subset=["company", "created_date"])
    )
    summary = RunningSummary(
        "company_key",
        ["leads", "first_lead_id", *companies.COMPANY_ATTRIBUTES],
        companies.merge_company_totals,
        companies.with_company_profile,
    )

    def process_batch(batch_df: DataFrame, table: StoredTable, batch_id: int) -> None:
        summary.upsert(companies.compute_company_totals(batch_df), table, batch_id)

    return start_foreach_batch(contacts, output, process_batch, interval)


def keep_bayes_model(
    leads: DataFrame,
    store: ModelStore,
    model_name: str,
    label: str = "meeting",
    predictors: Sequence[str] = DEPLOYED_PREDICTORS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally train and publish a naive Bayes model on each micro-batch of labelled leads."""
    numeric_columns, string_columns = split_predictors_by_type(leads, predictors)

    def process_batch(batch_df: DataFrame, table: StoredTable, batch_id: int) -> None:
        statistics = compute_class_statistics(batch_df, label, predictors)
        if table.exists:
            statistics = merge_statistics(table.read().unionByName(statistics))
        store.save(
            model_name,
            NaiveBayes(statistics, label, numeric_columns, string_columns),
            delivery=batch_id,
        )

    return start_foreach_batch(
        leads, store.table(model_name).path, process_batch, interval
    )


def monitor_score_log(
    log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the score log's daily volumes in a table with one row per day."""

    def process_batch(batch_df: DataFrame, table: StoredTable, batch_id: int) -> None:
        daily_volumes = compute_daily_volumes(batch_df)
        if table.exists:
            daily_volumes = merge_daily_volumes(table.read().union(daily_volumes))
        table.replace(daily_volumes, delivery=batch_id)

    return start_foreach_batch(log, output, process_batch, interval)
