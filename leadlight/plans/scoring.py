"""Jobs that score leads and append the scores to the log."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlight.functions.expressions import utc_timestamp_literal
from leadlight.models.store import Model, ModelStore
from leadlight.operators.features import with_current_features
from leadlight.operators.leads import Cohort
from leadlight.operators.monitoring import find_leads_due_for_scoring
from leadlight.operators.skew import last_per_key
from leadlight.plans.features import build_missing_tables
from leadlight.plans.training import DEPLOYED_MODEL, publish_bayes
from leadlight.runtime import checkpoint, materialize
from leadlight.schema import LABELS
from leadlight.sources.catalog import CatalogTables
from leadlight.sources.feed import (
    filter_accepted_records,
    get_latest_records,
    parse_feed,
    rejected_records,
)
from leadlight.sources.files import replace_folder
from leadlight.sources.model_server import LEADS_PER_MESSAGE, build_batch_requests
from leadlight.sources.reports import parse_reports, filter_rejected_items
from leadlight.sources.score_log import ScoreLog, batch_name
from leadlight.sources.stored import StagedPart, StoredTable


def quarantine_records(parsed: DataFrame, quarantine: str) -> None:
    """Append rejected feed records to the quarantine table, skipping those already present."""
    table = StoredTable(parsed.sparkSession, quarantine)
    table.append_unseen(rejected_records(parsed), "feed_id", "origin")


def load_feed(feed: DataFrame, quarantine: str) -> DataFrame:
    """Parse the feed once, and quarantine its rejected records."""
    parsed = materialize(parse_feed(feed))
    quarantine_records(parsed, quarantine)
    return parsed


def load_reports(spark: SparkSession, reports_dir: str, quarantine: str) -> DataFrame:
    """Load valid items from JSON reports, quarantining malformed files and invalid items."""
    parsed = materialize(parse_reports(spark, reports_dir))
    rejected = filter_rejected_items(parsed)
    StoredTable(spark, quarantine).append_unseen(rejected, *rejected.columns)
    return filter_accepted_records(parsed)


def score_batch(
    model: Model, leads: DataFrame, batch_no: int, run_time: datetime
) -> DataFrame:
    """Score each lead and add the batch number and run timestamp."""
    return model.score(leads).select(
        "lead_id",
        "score",
        F.lit(batch_no).cast("long").alias("batch_no"),
        utc_timestamp_literal(run_time).alias("created_at"),
    )


def score_feed(
    feed: DataFrame,
    store: ModelStore,
    model_name: str,
    log: ScoreLog,
    quarantine: str,
    run_time: datetime,
) -> DataFrame:
    """Score each lead's latest record as the next batch and return the logged rows."""
    model = store.load(model_name)
    leads = get_latest_records(load_feed(feed, quarantine))
    batch_no = log.next_batch_no
    logged = log.append(score_batch(model, leads, batch_no, run_time))
    batch_name_col = F.lit(batch_name(batch_no)).alias("batch_name")
    return logged.select("lead_id", "score", "batch_no", batch_name_col, "created_at")


def score_new_crm_leads(
    spark: SparkSession, crm_dir: str, work_dir: str, log: ScoreLog, cohort: Cohort
) -> DataFrame:
    """Build features, fit the deployed model on the cohort, and log scores for the newer leads.

    Each stage's output is stored in `work_dir` under the run timestamp. A restart skips completed
    stages, and the batch is appended to the log exactly once. Returns that batch.
    """
    run_id = f"crm-{cohort.as_of:%Y%m%dT%H%M%S}"
    if run_id not in log.table.parts:
        cohorts = {"training_features": cohort, "scoring_features": cohort.newer()}
        tables = [StoredTable(spark, f"{work_dir}/{run_id}/{name}") for name in cohorts]
        training_df, scoring_df = build_missing_tables(
            spark, crm_dir, tables, list(cohorts.values())
        )
        store = ModelStore(spark, f"{work_dir}/{run_id}/models")
        if not store.table(DEPLOYED_MODEL).exists:
            publish_bayes(training_df, store)
        model = store.load(DEPLOYED_MODEL)
        log.append(
            score_batch(model, scoring_df, log.next_batch_no, cohort.as_of), run_id
        )
    return log.read([run_id]).select("lead_id", "score", "batch_no", "created_at")


def rescore_due_leads(
    spark: SparkSession,
    tables: CatalogTables,
    store: ModelStore,
    model_name: str,
    run_time: datetime,
) -> DataFrame:
    """Score the catalog's live leads that are unscored or were touched since their last score.

    Appends the log's next batch and returns its rows with each lead's `reason` and `nth_contact`.
    """
    crm = tables.read_crm(spark)
    model = store.load(model_name)
    log = tables.read_log(spark)
    last_id, last_batch_no = (
        last or 0 for last in log.agg(F.max("id"), F.max("batch_no")).first()
    )
    due_leads = find_leads_due_for_scoring(crm.leads, crm.members, log).select(
        "lead_id", "reason"
    )
    leads = materialize(with_current_features(crm, due_leads).drop(*LABELS))
    tables.append_to_log(
        score_batch(model, leads, last_batch_no + 1, run_time), last_id + 1
    )

    batch = tables.read_log(spark).filter(F.col("batch_no") == last_batch_no + 1)
    logged = batch.select("lead_id", "score", "batch_no", "created_at")
    return leads.select("lead_id", "reason", "nth_contact").join(logged, "lead_id")


@dataclass(frozen=True)
class DailyRun:
    """One UTC day's scores, to be committed to the log as a single numbered batch."""

    day: date
    last_fetched: str
    scores: DataFrame

    def store(self, log: ScoreLog) -> StagedPart:
        """Stage the scores under the log's next batch number without committing them."""
        return log.store(self.scores.withColumn("batch_no", F.lit(log.next_batch_no)))

    def record(self, log: ScoreLog, staged_part: StagedPart) -> None:
        """Atomically commit the staged scores and advance the batch number and watermark."""
        log.record(staged_part, mark=self.last_fetched)


def plan_pending_runs(
    feed: DataFrame, model: Model, log: ScoreLog, quarantine: str, run_time: datetime
) -> list[DailyRun]:
    """Plan a run for each day with valid records fetched after the log's watermark, oldest first.

    All days are parsed and scored in one pass; each run then only copies its own day's scores.
    """
    fetched_at = F.col("fetched_at")
    is_new = (
        fetched_at > utc_timestamp_literal(log.mark)
        if log.mark
        else fetched_at.isNotNull()
    )
    records = filter_accepted_records(load_feed(feed.filter(is_new), quarantine))
    dated_records = records.withColumn("run_date", fetched_at.cast("date"))
    watermarks = (
        dated_records.groupBy("run_date")
        .agg(F.max(fetched_at).cast("string"))
        .collect()
    )
    if not watermarks:
        return []
    scored = model.score(
        last_per_key(dated_records, ["run_date", "lead_id"], ["feed_id"])
    )
    created_at = utc_timestamp_literal(run_time).alias("created_at")
    scores = materialize(
        scored.select("lead_id", "score", created_at, "run_date"), by="run_date"
    )
    return [
        DailyRun(day, last_fetched, scores.filter(F.col("run_date") == day))
        for day, last_fetched in sorted(watermarks)
    ]


def backfill_daily_runs(
    feed: DataFrame, model: Model, log: ScoreLog, quarantine: str, run_time: datetime
) -> list[date]:
    """Execute all pending daily runs and return their dates. Safe to interrupt and restart."""
    runs = plan_pending_runs(feed, model, log, quarantine, run_time)
    for run in runs:
        run.record(log, run.store(log))
    return [run.day for run in runs]


def write_requests(
    feed: DataFrame,
    batch_no: int,
    output_dir: str,
    quarantine: str,
    leads_per_message: int = LEADS_PER_MESSAGE,
) -> DataFrame:
    """Write and return the request messages for each lead's latest feed record."""
    leads = materialize(get_latest_records(load_feed(feed, quarantine)))
    return write_messages(leads, batch_no, output_dir, leads_per_message)


def write_messages(
    leads: DataFrame, batch_no: int, output_dir: str, leads_per_message: int
) -> DataFrame:
    """Overwrite `output_dir` with the leads' requests as plain JSON Lines files and return them."""
    # Bodies are too large for Parquet's batched reader, so use a row-based checkpoint instead.
    messages = checkpoint(
        build_batch_requests(leads, batch_name(batch_no), leads_per_message)
    )
    replace_folder(leads.sparkSession, output_dir, messages.select("body").write.text)
    return messages
