"""Command-line interface with one subcommand per job. Function parameters become CLI options."""

import argparse
import importlib
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadlight.models.store import ModelStore
from leadlight.operators.leads import Cohort
from leadlight.plans import features as feature_jobs
from leadlight.plans import remote as remote_jobs
from leadlight.plans import replies as reply_jobs
from leadlight.plans import scoring as scoring_jobs
from leadlight.plans import training as training_jobs
from leadlight.plans.training import DEPLOYED_MODEL, publish_bayes
from leadlight.runtime import build_session
from leadlight.schema import DEPLOYED_PREDICTORS, LABELS
from leadlight.sources.catalog import CatalogTables
from leadlight.sources.database import ScoreTable
from leadlight.sources.feed import read_feed
from leadlight.sources.model_server import HttpTransport, ModelServer
from leadlight.sources.score_log import ScoreLog
from leadlight.sources.stored import StoredTable, write_table
from leadlight.sources.tables import read_path, read_table
from leadlight.sources.training_csv import write_export
from leadlight.streaming import jobs as streams
from leadlight.streaming.sinks import read_stream

PASSWORD_ENV_VAR = "LEADLIGHT_DB_PASSWORD"


def utc_moment(text: str) -> datetime:
    """Parse an ISO timestamp or "now" as a naive UTC datetime. Assume UTC if it has no offset."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


# An option without a default is required.
OPTIONS = {
    "as_of": {
        "help": "the run's time (default: now)",
        "type": utc_moment,
        "default": "now",
    },
    "bayes": {
        "help": "naive Bayes's predictors",
        "nargs": "+",
        "default": DEPLOYED_PREDICTORS,
    },
    "csv": {"help": "folder of the CSV export"},
    "data": {"help": "folder of input tables, each NAME.parquet"},
    "database": {"help": "catalog database with the CRM tables and score_log"},
    "exclude": {
        "help": "columns that are no predictors",
        "nargs": "*",
        "default": LABELS,
    },
    "feed": {
        "help": "leads to score: a folder of JSON files, or a .parquet table of records"
    },
    "history": {"help": "Parquet table with an older score log"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "interval": {
        "help": "keep running, such as '1 minute' (default: drain once)",
        "default": None,
    },
    "key": {"help": "the column that identifies a lead", "default": "lead_id"},
    "label": {
        "help": "the 0/1 column to predict (default: meeting)",
        "default": "meeting",
    },
    "log": {"help": "folder of the score log"},
    "model": {
        "help": f"model name (default: {DEPLOYED_MODEL})",
        "default": DEPLOYED_MODEL,
    },
    "models": {"help": "folder of saved models"},
    "output": {"help": "folder for the results"},
    "quarantine": {"help": "folder for rejected input"},
    "query": {"help": "MODULE.FUNCTION in leadlight.queries, such as crm.company_keys"},
    "replace": {
        "help": "rebuild stored months too",
        "action": "store_true",
        "default": False,
    },
    "replies": {"help": "Parquet table of model server replies"},
    "reports": {"help": "folder of report files, each one JSON array"},
    "runs": {"help": "number of monthly runs (default: 6)", "type": int, "default": 6},
    "table": {"help": "folder of the stored table"},
    "unanswered": {
        "help": "share of leads that may get no score",
        "type": float,
        "default": 0.0,
    },
    "unused": {
        "help": "list those of old versions",
        "action": "store_true",
        "default": False,
    },
    "url": {"help": "address of the model server or the database"},
    "user": {
        "help": f"database user; set the password in {PASSWORD_ENV_VAR}",
        "default": None,
    },
}

COMMANDS: dict[str, Callable] = {}


def command(job: Callable) -> Callable:
    """Register a function as a subcommand. It must take `spark`, then parameters from OPTIONS."""
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


@command
def snapshot_crm(spark, data, output):
    """Validate and snapshot the CRM tables, and report rows with data quality issues."""
    return feature_jobs.snapshot_crm(spark, data, output)


@command
def build_features(spark, data, table, as_of):
    """Build the feature table for the training cohort."""
    return feature_jobs.build_feature_table(spark, data, table, Cohort(as_of))


@command
def advance_features(spark, data, table, as_of):
    """Update a stored feature table to a later cohort."""
    changes = feature_jobs.advance_feature_table(spark, data, table, Cohort(as_of))
    return changes.groupBy("outcome").count()


@command
def rebuild_history(spark, data, table, as_of, runs, replace):
    """Backfill monthly snapshots of the feature table."""
    cohorts = [Cohort(as_of).earlier(months) for months in range(runs)]
    history = feature_jobs.rebuild_feature_history(
        spark, data, table, cohorts, replace=replace
    )
    return history.groupBy("snapshot_month").count()


@command
def export_csv(spark, table, csv):
    """Export a stored feature table as CSV for training."""
    write_export(StoredTable(spark, table).read(), csv)


@command
def train(spark, csv, output, label):
    """Fit and compare four classifiers on a CSV export."""
    return training_jobs.train_and_compare(spark, csv, output, label)


@command
def train_inferred(spark, csv, output, key, label, exclude, bayes):
    """Fit and compare four classifiers on a CSV export with an inferred schema."""
    return training_jobs.train_on_any_columns(
        spark, csv, output, key, label, exclude, bayes
    )


@command
def refresh_model(spark, data, models, model, as_of):
    """Retrain on the latest cohort, replacing the saved model only if ranking quality improves."""
    return training_jobs.refresh_model(
        spark, data, Cohort(as_of), ModelStore(spark, models), model
    )


@command
def publish(spark, table, models, model, label):
    """Fit naive Bayes on a stored feature table and save it by name."""
    publish_bayes(
        StoredTable(spark, table).read(), ModelStore(spark, models), model, label
    )


@command
def import_log(spark, history, log):
    """Initialize a score log from an existing one."""
    ScoreLog(spark, log).import_history(read_path(spark, history, "score_log"))


@command
def score(spark, feed, models, model, log, quarantine, as_of):
    """Score the full feed and append the results to the log as a new batch."""
    records = read_feed(spark, feed)
    store = ModelStore(spark, models)
    return scoring_jobs.score_feed(
        records, store, model, ScoreLog(spark, log), quarantine, as_of
    )


@command
def catch_up(spark, feed, models, model, log, quarantine, as_of):
    """Backfill scores for records fetched since the log's watermark, one numbered run per day."""
    records = read_feed(spark, feed)
    saved_model = ModelStore(spark, models).load(model)
    days = scoring_jobs.backfill_daily_runs(
        records, saved_model, ScoreLog(spark, log), quarantine, as_of
    )
    print(f"scored days: {', '.join(map(str, days)) or 'none'}")


@command
def score_crm(spark, data, output, log, as_of):
    """Build features, train, and log scores for newer leads; use the same --as-of to resume."""
    score_log = ScoreLog(spark, log)
    return scoring_jobs.score_new_crm_leads(
        spark, data, output, score_log, Cohort(as_of)
    )


@command
def rescore(spark, database, models, model, as_of):
    """Score the leads due for scoring in a catalog database, and append to its log table."""
    tables = CatalogTables.in_database(database)
    store = ModelStore(spark, models)
    return scoring_jobs.rescore_due_leads(spark, tables, store, model, as_of)


@command
def load_reports(spark, reports, table, quarantine):
    """Load leads from a directory of JSON reports into a typed table."""
    return write_table(scoring_jobs.load_reports(spark, reports, quarantine), table)


@command
def score_remotely(spark, feed, url, log, output, as_of, unanswered):
    """Score the feed on a remote model server; reruns send only leads without a response."""
    records = read_feed(spark, feed)
    server = ModelServer(HttpTransport(url))
    return remote_jobs.score_remotely(
        records,
        server,
        ScoreLog(spark, log),
        output,
        as_of,
        max_unanswered_share=unanswered,
    )


@command
def load_replies(spark, replies, log, quarantine, as_of):
    """Append replies that are not already in the score log."""
    reply_jobs.load_replies(
        _read_scoring_replies(spark, replies), ScoreLog(spark, log), quarantine, as_of
    )


@command
def write_back(spark, replies, data, log, table):
    """Merge replies into the table of current scores for active leads."""
    leads = read_table(spark, data, "crm_leads")
    logged_scores = ScoreLog(spark, log).read()
    target = StoredTable(spark, table)
    return reply_jobs.write_back_scores(
        _read_scoring_replies(spark, replies), leads, logged_scores, target
    )


@command
def load_database(spark, replies, url, user, quarantine, as_of):
    """Insert scores from model server replies into the relational score table."""
    target = ScoreTable(url, user, os.environ.get(PASSWORD_ENV_VAR))
    reply_jobs.load_database(
        _read_scoring_replies(spark, replies), target, quarantine, as_of
    )


@command
def stream_scores(spark, inbox, table, models, model, quarantine, interval):
    """Score feed records as they arrive."""
    feed = read_stream(spark, inbox, "scoring_feed")
    store = ModelStore(spark, models)
    return streams.score_arriving_leads(feed, table, store, model, quarantine, interval)


@command
def stream_replies(spark, inbox, table, quarantine, interval):
    """Maintain each lead's latest score from a stream of model server replies."""
    replies = read_stream(spark, inbox, "scoring_replies")
    return streams.keep_latest_scores(replies, table, quarantine, interval)


@command
def stream_touches(spark, inbox, table, data, interval):
    """Maintain each lead's touch count and first and last campaign."""
    members = read_stream(spark, inbox, "campaign_members")
    campaigns = read_table(spark, data, "campaigns")
    return streams.keep_touch_summary(members, table, campaigns, interval)


@command
def stream_companies(spark, inbox, table, interval):
    """Maintain each company's lead count and earliest attributes."""
    return streams.keep_company_profiles(
        read_stream(spark, inbox, "crm_leads"), table, interval
    )


@command
def stream_model(spark, inbox, models, model, label, interval):
    """Update a naive Bayes model as labelled leads arrive."""
    leads = read_stream(spark, inbox, "training_leads")
    store = ModelStore(spark, models)
    return streams.keep_bayes_model(leads, store, model, label, interval=interval)


@command
def stream_monitor(spark, inbox, table, interval):
    """Track the score log's daily volumes."""
    return streams.monitor_score_log(
        read_stream(spark, inbox, "score_log"), table, interval
    )


@command
def report(spark, query, data, output, as_of):
    """Run a predefined query and store its result."""
    module, _, name = query.partition(".")
    query_fn = getattr(importlib.import_module(f"leadlight.queries.{module}"), name)
    time_args = {"cohort": Cohort(as_of), "run_time": as_of}
    kwargs = {
        key: time_args[key]
        for key in inspect.signature(query_fn).parameters
        if key in time_args
    }
    return write_table(query_fn(spark, data, **kwargs), output)


@command
def compact(spark, table):
    """Compact a stored table's appends into one part. Run only while no job is writing to it."""
    StoredTable(spark, table).compact()


@command
def list_folders(spark, table, unused):
    """List the directories containing a stored table's current files, for external tools."""
    stored_table = StoredTable(spark, table)
    for folder in stored_table.unused_folders() if unused else stored_table.folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then show the first rows of its result or await its streaming query."""
    parser = argparse.ArgumentParser(
        prog="leadlight", description="Lead scoring on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", metavar="COMMAND", required=True
    )
    for name, job in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in list(inspect.signature(job).parameters)[1:]:
            flag = f"--{option.replace('_', '-')}"
            spec = OPTIONS[option]
            subparser.add_argument(flag, required="default" not in spec, **spec)

    options = vars(parser.parse_args(argv))
    result = COMMANDS[options.pop("command")](build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show()


def _read_scoring_replies(spark: SparkSession, path: str) -> DataFrame:
    return read_path(spark, path, "scoring_replies", spread=True)
