"""Score the feed on a remote model server and track the outcome of every requested lead."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.functions.expressions import utc_timestamp_literal
from leadlight.plans.scoring import load_feed, write_messages
from leadlight.runtime import materialize
from leadlight.sources.feed import get_latest_records
from leadlight.sources.model_server import LEADS_PER_MESSAGE, Server
from leadlight.sources.replies import newest_entries, parse_replies
from leadlight.sources.score_log import ScoreLog, batch_name
from leadlight.sources.stored import StoredTable, write_table


class IncompleteBatchError(RuntimeError):
    """The server left too many leads unscored, so nothing was logged."""


def score_remotely(
    feed: DataFrame,
    server: Server,
    log: ScoreLog,
    work_dir: str,
    run_time: datetime,
    size: int = LEADS_PER_MESSAGE,
    sendings: int = 3,
    max_unanswered_share: float = 0.0,
) -> DataFrame:
    """Score the feed on a model server and append the results as the log's next batch.

    Leads whose request failed, that are missing from the reply or that have no valid probability
    are rebatched and retried, for up to `sendings` attempts in total. If the unscored fraction
    still exceeds `max_unanswered_share`, the job raises `IncompleteBatchError` and logs nothing;
    a rerun sends only those leads, under the same batch number. Requests, replies and the
    `unanswered` leads are stored under `work_dir`.

    Returns every requested lead with its logged `score` and the `attempt` that produced it, or
    nulls if unscored.
    """
    spark = feed.sparkSession
    batch_no = log.next_batch_no
    batch_dir = f"{work_dir}/{batch_name(batch_no)}"
    requested, replies = (
        StoredTable(spark, f"{batch_dir}/{name}") for name in ("leads", "replies")
    )
    if not requested.exists:
        requested.replace(
            get_latest_records(load_feed(feed, f"{work_dir}/rejected_records"))
        )
    leads = requested.read()

    def get_pending_leads() -> DataFrame:
        return materialize(
            leads.join(newest_entries(replies.read()), "lead_id", "left_anti")
        )

    pending = get_pending_leads() if replies.exists else leads
    for attempt in range(replies.version + 1, replies.version + 1 + max(sendings, 1)):
        messages = write_messages(
            pending, batch_no, f"{batch_dir}/requests-{attempt}", size
        )
        raw_replies = server.send(
            messages.withColumn("attempt", F.lit(attempt))
        ).select(
            F.col("message_no").alias("reply_id"),
            F.lit(batch_no).cast("long").alias("batch_no"),
            utc_timestamp_literal(run_time).alias("received_at"),
            "body",
        )
        replies.append(parse_replies(raw_replies).withColumn("attempt", F.lit(attempt)))
        pending = get_pending_leads()
        if pending.isEmpty():
            break

    num_unscored = write_table(
        pending.select("lead_id"), f"{batch_dir}/unanswered"
    ).count()
    if num_unscored > max_unanswered_share * leads.count():
        raise IncompleteBatchError(
            f"{num_unscored} leads have no answer; see {batch_dir}/unanswered"
        )
    scores = newest_entries(replies.read()).select("lead_id", "score", "attempt")
    audit_cols = {
        "batch_no": F.lit(batch_no).cast("long"),
        "created_at": utc_timestamp_literal(run_time),
    }
    outcomes = (
        leads.select("lead_id").join(scores, "lead_id", "left").withColumns(audit_cols)
    )
    outcomes = write_table(outcomes, f"{batch_dir}/outcomes")
    log.append(outcomes.filter(F.isnotnull("score")))
    return outcomes
