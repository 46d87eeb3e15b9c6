"""Tests that streaming jobs process each micro-batch exactly once across failures and restarts."""

import json
from collections import Counter
from datetime import date, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from leadlight.models.bayes import NaiveBayes
from leadlight.models.store import ModelStore
from leadlight.operators import skew, touches
from leadlight.sources.stored import StoredTable, resolve_data_folders
from leadlight.streaming import jobs, sinks
from leadlight.streaming.sinks import read_stream
from tests.support import (
    Stopped,
    make_arrow_table,
    stopping_at,
    table,
    to_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows as a new micro-batch file and returns the source stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_batch(table_name, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(table_name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        return read_stream(spark, str(input_dir), table_name, files_per_delivery=1)

    return add_batch


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def crash_between_commit_and_checkpoint(start_query):
    """Fail the query after the sink commits a micro-batch but before the checkpoint records it."""
    original_commit = StoredTable.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped"
    ):
        patch.setattr(StoredTable, "commit", commit_then_fail)
        start_query().awaitTermination()


def test_touch_summary_counts_once_across_restarts_and_handles_late_data(
    spark, deliver, output
):
    campaigns_df = table(
        spark, "campaigns", [{"id": str(d), "name": f"day {d}"} for d in range(1, 8)]
    )

    def start_query(day):
        touch = {"id": "t", "lead_id": "a", "campaign_id": str(day)}
        stream = deliver(
            "campaign_members", touch | {"created_date": datetime(2025, 1, day)}
        )
        return jobs.keep_touch_summary(stream, output, campaigns_df)

    start_query(4).awaitTermination()
    crash_between_commit_and_checkpoint(lambda: start_query(7))
    with stopping_at(StoredTable, "commit"):
        start_query(5).awaitTermination()
    for day in (2, 6, 3, 1):
        start_query(day).awaitTermination()
    assert to_sorted_tuples(sinks.read_summary(spark, output)) == [
        ("a", 7, "day 1", "day 7")
    ]


@pytest.mark.parametrize("limit", [skew.MAX_BROADCAST_BYTES, 0])
def test_campaign_broadcast_size_is_checked_once_per_query(
    spark, deliver, output, monkeypatch, limit
):
    """Cover duplicates, nulls, unknown campaigns and a micro-batch with no valid rows."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    fits_broadcast_spy = Mock(wraps=skew.fits_broadcast)
    for module in (skew, touches, jobs):
        monkeypatch.setattr(module, "fits_broadcast", fits_broadcast_spy, raising=False)
    campaign_names = {"1": "fair", "2": "mail", "3": None}
    campaigns_df = table(
        spark,
        "campaigns",
        [{"id": n, "name": name} for n, name in campaign_names.items()],
    )
    dated_touch = {
        "id": "t1",
        "lead_id": "a",
        "campaign_id": "1",
        "created_date": datetime(2025, 1, 1),
    }
    undated_touch = {"id": "t2", "lead_id": "a", "campaign_id": "2"}
    deliver(
        "campaign_members",
        undated_touch,
        undated_touch,
        {"id": "t3", "lead_id": "b", "campaign_id": "3"},
    )
    invalid_overrides = [
        {"lead_id": None},
        {"campaign_id": None},
        {"campaign_id": "unknown"},
    ]
    deliver(
        "campaign_members", *(dated_touch | override for override in invalid_overrides)
    )
    stream = deliver("campaign_members", dated_touch, undated_touch)

    jobs.keep_touch_summary(stream, output, campaigns_df).awaitTermination()
    expected = [("a", 4, "fair", "mail"), ("b", 1, None, None)]
    assert to_sorted_tuples(sinks.read_summary(spark, output)) == expected
    assert fits_broadcast_spy.call_count == 1


def test_summary_upserts_by_key_and_rewrites_only_affected_buckets(
    spark, deliver, output, monkeypatch
):
    monkeypatch.setattr(sinks, "ROWS_PER_BUCKET", 8)

    def run_batch(company_ids, day):
        base_lead = {
            "is_deleted": False,
            "created_date": datetime(2025, 1, day),
            "id": f"day {day}",
        }
        leads = [base_lead | {"company": f"firm {n}"} for n in company_ids]
        jobs.keep_company_profiles(
            deliver("crm_leads", *leads), output
        ).awaitTermination()
        return resolve_data_folders(spark, output)

    assert len(run_batch(range(5), 5)) == 1
    folders_before = run_batch(range(30), 6)
    folders_after = run_batch([0], 1)
    assert (
        len(folders_after) == 4 and len(set(folders_before) & set(folders_after)) == 3
    )
    stored_rows = [
        row for folder in folders_after for row in pq.read_table(folder).to_pylist()
    ]
    assert len({row["company_key"] for row in stored_rows}) == len(stored_rows)
    expected = [(1, "day 6")] * 25 + [(2, "day 5")] * 4 + [(3, "day 1")]
    assert (
        sorted((row["leads"], row["first_lead_id"]) for row in stored_rows) == expected
    )


def test_redelivered_records_are_scored_or_quarantined_once(
    spark, deliver, output, tmp_path
):
    store = ModelStore(spark, str(tmp_path / "models"))
    quarantine_path = str(tmp_path / "quarantine")
    train_df = table(spark, "training_leads", [{"meeting": 0}, {"meeting": 1}])
    store.save("m", NaiveBayes.fit(train_df))

    def run_batch(*feed_ids):
        payloads = {
            1: json.dumps({"lead_id": "a"}),
            2: None,
            3: json.dumps({"lead_id": "a"}),
        }
        records = [{"feed_id": n, "payload": payloads[n]} for n in feed_ids]
        stream = deliver("scoring_feed", *records)
        jobs.score_arriving_leads(
            stream, output, store, "m", quarantine_path
        ).awaitTermination()

    run_batch(3, 3, 2)
    [first_part] = resolve_data_folders(spark, output)
    run_batch(1, 2, 3)
    run_batch()
    assert first_part in resolve_data_folders(spark, output)
    scores_table = StoredTable(spark, output)
    assert (to_sorted_tuples(scores_table.read()), scores_table.version) == (
        [(n, "a", None, 0.5) for n in (1, 3)],
        2,
    )
    assert StoredTable(spark, quarantine_path).read().count() == 1


def test_model_can_score_after_each_batch(spark, deliver, output):
    store = ModelStore(spark, output)
    new_lead_df = table(spark, "training_leads", [{"lead_id": "new", "state": "tx"}])
    for meeting, state, expected_score in [(1, "ca", 1), (0, "tx", 1 / 1001)]:
        lead = {"meeting": meeting, "state": state}
        jobs.keep_bayes_model(
            deliver("training_leads", lead), store, "m"
        ).awaitTermination()
        assert store.load("m").score(new_lead_df).first().score == pytest.approx(
            expected_score
        )


def test_monitor_state_is_consistent_after_batch_replay(spark, deliver, output):
    def start_query(day, score):
        row = {
            "id": 1,
            "lead_id": "a",
            "score": score,
            "created_at": datetime(2025, 1, day, 23),
        }
        return jobs.monitor_score_log(deliver("score_log", row), output)

    crash_between_commit_and_checkpoint(lambda: start_query(1, 0.75))
    start_query(30, 2.0).awaitTermination()
    start_query(1, 0.25).awaitTermination()
    assert to_sorted_tuples(StoredTable(spark, output).read()) == [
        (date(2025, 1, 1), 2, 0, 1, 0.5),
        (date(2025, 1, 30), 1, 1, 0, None),
    ]


def test_bucket_writes_are_split_across_tasks(spark, deliver, output, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_BUCKET", 600)
    monkeypatch.setattr(sinks, "ROWS_PER_WRITER", 100)
    base_lead = {"is_deleted": False, "created_date": datetime(2025, 1, 1), "id": "a"}
    for start_id in (0, 900):
        leads = [
            base_lead | {"company": f"firm {n}"}
            for n in range(start_id, start_id + 1_000)
        ]
        jobs.keep_company_profiles(
            deliver("crm_leads", *leads), output
        ).awaitTermination()

    summary_df = sinks.read_summary(spark, output).selectExpr(
        "leads", "input_file_name() AS file", "pmod(xxhash64(company_key), 2) AS bucket"
    )
    rows = summary_df.collect()
    assert Counter(row.leads for row in rows) == {1: 1_800, 2: 100}
    assert all(f"/bucket={row.bucket}/" in row.file for row in rows)
    assert max(Counter(row.file for row in rows).values()) < 150
