"""Replay a full table through each streaming job in several batches, with a restart in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadlight.models.store import ModelStore
from leadlight.plans.training import DEPLOYED_MODEL
from leadlight.queries.models import create_deployed_model_store
from leadlight.runtime import new_scratch_path
from leadlight.sources.stored import StoredTable
from leadlight.sources.tables import read_table
from leadlight.streaming import jobs
from leadlight.streaming.replay import replay
from leadlight.streaming.sinks import read_summary


def stream_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid feed record with the saved model, appending scores as records arrive."""
    base_path = new_scratch_path(spark, "feed-scores")
    job = partial(
        jobs.score_arriving_leads,
        output=f"{base_path}/scores",
        store=create_deployed_model_store(spark, data_dir),
        model_name=DEPLOYED_MODEL,
        quarantine=f"{base_path}/quarantine",
    )
    replay(spark, data_dir, "scoring_feed", job, deliveries_per_run=(2, 1, 0))
    return StoredTable(spark, f"{base_path}/scores").read()


def stream_reply_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each lead's latest score from the model server's replies."""
    base_path = new_scratch_path(spark, "latest-scores")
    job = partial(
        jobs.keep_latest_scores,
        output=f"{base_path}/scores",
        quarantine=f"{base_path}/quarantine",
    )
    replay(spark, data_dir, "scoring_replies", job)
    return read_summary(spark, f"{base_path}/scores")


def stream_touch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each lead's touch count and first and last campaign."""
    output_path = new_scratch_path(spark, "touch-summary")
    campaigns_df = read_table(spark, data_dir, "campaigns")
    job = partial(jobs.keep_touch_summary, output=output_path, campaigns=campaigns_df)
    replay(spark, data_dir, "campaign_members", job)
    return read_summary(spark, output_path)


def stream_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each company's lead count and earliest attributes as leads arrive."""
    output_path = new_scratch_path(spark, "company-profiles")
    replay(
        spark,
        data_dir,
        "crm_leads",
        partial(jobs.keep_company_profiles, output=output_path),
    )
    return read_summary(spark, output_path)


def stream_bayes_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the naive Bayes parameters as labelled leads arrive."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    job = partial(jobs.keep_bayes_model, store=store, model_name=DEPLOYED_MODEL)
    replay(spark, data_dir, "training_leads", job)
    return store.load(DEPLOYED_MODEL).parameters()


def stream_daily_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the score log's daily volume, invalid row count and score metrics."""
    output_path = new_scratch_path(spark, "daily-scores")
    replay(
        spark,
        data_dir,
        "score_log",
        partial(jobs.monitor_score_log, output=output_path),
    )
    return StoredTable(spark, output_path).read()
