"""End-to-end job tests covering persisted output, reruns and recovery after a failure."""

import json
from datetime import date, datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlight.models.bayes import NaiveBayes
from leadlight.models.store import ModelStore
from leadlight.operators import skew, touches
from leadlight.plans import features, remote, scoring, training
from leadlight.queries import AS_OF, crm_sql, models_sql, preparation_sql, scoring_sql
from leadlight.queries.crm import COHORT
from leadlight.schema import SchemaError
from leadlight.sources.model_server import ModelServer
from leadlight.sources.score_log import ScoreLog
from leadlight.sources.stored import StoredTable
from leadlight.sources.tables import read_validated_crm, read_table
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    get_physical_plan,
    run_sql,
    stopping_at,
    table,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def store(spark, awkward_data, tmp_path_factory):
    model_store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    model_store.save(
        "bayes", NaiveBayes.fit(read_table(spark, awkward_data, "training_leads"))
    )
    return model_store


def make_feed(spark, *records):
    """Build a scoring feed from (lead_id, day[, hour]) tuples, dated in January 2025."""
    rows = [
        {
            "feed_id": n,
            "fetched_at": datetime(2025, 1, *day_hour),
            "payload": f'{{"lead_id": "{lead_id}"}}',
        }
        for n, (lead_id, *day_hour) in enumerate(records)
    ]
    return table(spark, "scoring_feed", rows)


def test_snapshot_fails_on_crm_schema_mismatch(spark, tmp_path):
    crm_dir = write_tables(tmp_path / "crm")
    pq.write_table(pa.table({"id": [1]}), f"{crm_dir}/campaigns.parquet")
    with pytest.raises(
        SchemaError, match="id is bigint, not string; column name is missing"
    ):
        features.snapshot_crm(spark, crm_dir, str(tmp_path / "snapshot"))
    assert not (tmp_path / "snapshot").exists()


def test_overwritten_snapshot_matches_source_crm(
    spark, awkward_data, small_data, tmp_path
):
    for crm_dir in (small_data, awkward_data):
        features.snapshot_crm(spark, crm_dir, str(tmp_path))
    snapshot, source = (
        read_validated_crm(spark, str(path)) for path in (tmp_path, awkward_data)
    )
    for snapshot_df, source_df in zip(snapshot, source):
        assert_same_rows(snapshot_df, source_df)


def test_timezone_aware_crm_timestamps_are_read_as_utc(spark, tmp_path):
    crm_dir = write_tables(tmp_path, crm_leads=[{"id": "a", "created_date": AS_OF}])
    leads = pq.read_table(f"{crm_dir}/crm_leads.parquet")
    tz_aware = leads["created_date"].cast(pa.timestamp("us", "UTC"))
    pq.write_table(
        leads.set_column(1, "created_date", tz_aware), f"{crm_dir}/crm_leads.parquet"
    )
    assert read_validated_crm(spark, crm_dir).leads.first().created_date == AS_OF


def test_monthly_merge_is_atomic_and_idempotent(spark, awkward_data, tmp_path):
    table_dir = str(tmp_path)
    previous_df = features.build_feature_table(
        spark, awkward_data, table_dir, COHORT.earlier(1)
    )
    with stopping_at(StoredTable, "commit"):
        features.advance_feature_table(spark, awkward_data, table_dir, COHORT)
    assert_same_rows(StoredTable(spark, table_dir).read(), previous_df)

    features.advance_feature_table(spark, awkward_data, table_dir, COHORT)
    rerun_df = features.advance_feature_table(spark, awkward_data, table_dir, COHORT)
    assert to_sorted_tuples(rerun_df.select("outcome").distinct()) == [("kept",)]
    feature_table = StoredTable(spark, table_dir)
    assert feature_table.version == 2
    assert_same_rows(
        feature_table.read(), run_sql(crm_sql.LEAD_FEATURE_TABLE, awkward_data)
    )


def test_history_rebuild_skips_completed_months_on_restart(
    spark, awkward_data, tmp_path
):
    job_args = (spark, awkward_data, str(tmp_path), [COHORT.earlier(1), COHORT])
    with stopping_at(StoredTable, "commit", call=2):
        features.rebuild_feature_history(*job_args)
    assert len(StoredTable(spark, str(tmp_path)).parts) == 1
    for _ in range(2):
        features.rebuild_feature_history(*job_args)
    history_table = StoredTable(spark, str(tmp_path))
    assert (sorted(history_table.parts), history_table.version) == (
        ["2025-07-01", "2025-08-01"],
        2,
    )
    august_df = history_table.read(["2025-08-01"]).drop("snapshot_month")
    assert_same_rows(august_df, run_sql(crm_sql.LEAD_FEATURE_TABLE, awkward_data))


def test_history_rebuild_scans_leads_once_per_month(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_stage, plans = StoredTable.stage, []

    def capture_plan(history_table, df):
        plans.append(get_physical_plan(df))
        return original_stage(history_table, df)

    sample_spy = Mock(wraps=skew._sample_hot_rows)
    monkeypatch.setattr(skew, "_sample_hot_rows", sample_spy)
    monkeypatch.setattr(StoredTable, "stage", capture_plan)
    cohorts = [COHORT.earlier(months) for months in range(6)]
    history_df = features.rebuild_feature_history(
        spark, awkward_data, str(tmp_path), cohorts
    )
    assert_same_rows(history_df, run_sql(crm_sql.FEATURE_HISTORY, awkward_data))
    assert [plan.count("FileScan parquet [lead_id") for plan in plans] == [1] * 6
    assert all("_slice" in plan for plan in plans), "hot companies are still divided"
    assert sample_spy.call_count == 1


def test_history_without_dated_leads_has_empty_partitions(spark, tmp_path):
    crm_dir = write_tables(
        tmp_path / "crm", crm_leads=[{"id": "a", "is_deleted": False}]
    )
    output_dir = str(tmp_path / "history")
    history_df = features.rebuild_feature_history(
        spark, crm_dir, output_dir, [COHORT.earlier(1), COHORT]
    )
    assert (history_df.count(), len(StoredTable(spark, output_dir).parts)) == (0, 2)


def test_training_job_saves_reports_and_models(spark, small_data, tmp_path):
    export_dir = tmp_path / "export"
    output_dir = tmp_path / "output"
    export_dir.mkdir()
    lines = (
        pq.read_table(f"{small_data}/training_csv.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    for name, file_lines in lines.groupby("file_name"):
        (export_dir / name).write_text(
            "\n".join([*file_lines["line"], "too,few,cells"])
        )
    metrics = sorted(
        training.train_and_compare(spark, str(export_dir), str(output_dir)).collect()
    )

    dedup_sql = f"""FROM ({preparation_sql.ACCEPTED_CSV_LINES})
                 QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY file_name, line_no) = 1"""
    split_sql = (
        f"FROM ({preparation_sql.train_test_split_sql(dedup_sql)}) WHERE split_name ="
    )
    train_sql = f"{split_sql} 'train'"
    holdout_sql = f"{split_sql} 'test' AND {preparation_sql.IS_COMPLETE}"
    bayes = run_sql(
        f"{models_sql.bayes_ctes_sql(train_sql, holdout_sql)} FROM scores", small_data
    ).to_pandas()
    expected_counts = (
        run_sql(train_sql, small_data).num_rows,
        len(bayes),
        bayes["meeting"].sum(),
    )
    assert [row.model_name for row in metrics] == ["bayes", "enet", "svm", "tree"]
    for row in metrics:
        assert (
            row[1:4]
            == expected_counts
            == (row.train_rows, sum(row[4:8]), row.tp + row.fn)
        )
    assert metrics[0].tp == (bayes["predicted"] * bayes["meeting"]).sum()
    assert metrics[0].auc == round(pairwise_auc(bayes["score"], bayes["meeting"]), 3)

    for report in ("quarantine", "features", "correlations", "confusion", "roc"):
        assert StoredTable(spark, str(output_dir / report)).read().count() > 0
    model_store = ModelStore(spark, str(output_dir / "models"))
    leads_df = read_table(spark, small_data, "training_leads")
    assert all(
        model_store.load(name).score(leads_df).count() for name in ("bayes", "enet")
    )


def test_each_scoring_run_increments_batch_number(spark, store, tmp_path):
    feed_df = make_feed(spark, ("a", 1), ("a", 2), ("", 2))
    quarantine_dir = str(tmp_path / "quarantine")
    for batch_name in ("batch-1", "batch-2"):
        log = ScoreLog(spark, str(tmp_path / "log"))
        [scored] = scoring.score_feed(
            feed_df, store, "bayes", log, quarantine_dir, AS_OF
        ).collect()
        assert (scored.lead_id, scored.batch_name, scored.created_at) == (
            "a",
            batch_name,
            AS_OF,
        )
    assert log.read().select("id").distinct().count() == 2
    assert StoredTable(spark, quarantine_dir).read().count() == 1


def test_daily_backfill_resumes_and_includes_new_records(spark, store, tmp_path):
    def run_backfill(*records):
        log = ScoreLog(spark, str(tmp_path / "log"))
        feed_df = make_feed(spark, *records)
        model = store.load("bayes")
        return scoring.backfill_daily_runs(
            feed_df, model, log, str(tmp_path / "quarantine"), AS_OF
        )

    initial_records = [("a", 1, 9), ("b", 2, 9)]
    with stopping_at(ScoreLog, "record", call=2):
        run_backfill(*initial_records)
    all_records = [*initial_records, ("c", 2, 15), ("a", 5, 9)]
    assert run_backfill(*all_records) == [date(2025, 1, 2), date(2025, 1, 5)]
    assert run_backfill(*all_records) == []

    log = ScoreLog(spark, str(tmp_path / "log"))
    logged_rows = to_sorted_tuples(log.read().select("batch_no", "lead_id"))
    assert logged_rows == [(1, "a"), (2, "b"), (2, "c"), (3, "a")]
    assert (log.next_batch_no, log.mark) == (4, datetime(2025, 1, 5, 9))


def test_crm_scoring_resumes_from_checkpoints_and_logs_once(
    spark, awkward_data, tmp_path
):
    def run_scoring(crm_dir):
        log = ScoreLog(spark, str(tmp_path / "log"))
        return scoring.score_new_crm_leads(
            spark, crm_dir, str(tmp_path / "work"), log, COHORT
        )

    history_df = read_table(spark, awkward_data, "score_log")
    ScoreLog(spark, str(tmp_path / "log")).import_history(history_df)
    with stopping_at(ScoreLog, "record"):
        run_scoring(awkward_data)
    expected = run_sql(scoring_sql.NEWER_LEAD_SCORES, awkward_data)
    for _ in range(2):
        assert_same_rows(run_scoring(str(tmp_path / "never-read")), expected)
    log_df = ScoreLog(spark, str(tmp_path / "log")).read()
    assert log_df.count() == history_df.count() + expected.num_rows


def test_crm_scoring_aggregates_touches_once(
    spark, awkward_data, tmp_path, monkeypatch
):
    calls, original_fn = [], touches.touch_totals
    monkeypatch.setattr(
        touches, "touch_totals", lambda df: calls.append(1) or original_fn(df)
    )
    log = ScoreLog(spark, str(tmp_path / "log"))
    scoring.score_new_crm_leads(
        spark, awkward_data, str(tmp_path / "work"), log, COHORT
    )
    assert len(calls) == 1


def test_remote_batch_is_logged_atomically_and_rerun_sends_only_unscored_leads(
    spark, tmp_path
):
    def run_scoring(probability, rejected_id=None, omitted_id=None):
        seen_bodies = set()

        def transport(body):
            # Fake server: returns 503 on each request's first attempt and for any request
            # containing `rejected_id`, and leaves `omitted_id` out of successful responses.
            ids = [request["id"] for request in json.loads(body)["requests"]]
            if rejected_id in ids or body not in seen_bodies:
                seen_bodies.add(body)
                return 503, "busy"
            result = {"Probability_1": probability}
            entries = [
                {"id": lead_id, "result": result}
                for lead_id in [*ids, "stray"]
                if lead_id != omitted_id
            ]
            return 200, json.dumps({"responses": entries})

        server = ModelServer(transport, 2, 0)
        log = ScoreLog(spark, str(tmp_path / "log"))
        feed_df = make_feed(spark, ("a", 1), ("b", 1), ("c", 1))
        return remote.score_remotely(
            feed_df, server, log, str(tmp_path), AS_OF, size=2, sendings=1
        )

    with pytest.raises(remote.IncompleteBatchError, match="2 leads"):
        run_scoring(0.25, rejected_id="c", omitted_id="b")
    assert not ScoreLog(spark, str(tmp_path / "log")).table.exists
    assert to_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/batch-1/unanswered").read()
    ) == [("b",), ("c",)]
    failures_df = (
        StoredTable(spark, f"{tmp_path}/batch-1/replies").read().dropna(subset="reason")
    )
    assert to_sorted_tuples(failures_df.select("reply_id", "text")) == [(2, "busy")]

    expected = [
        ("a", 0.25, 1, 1, AS_OF),
        ("b", 0.75, 2, 1, AS_OF),
        ("c", 0.75, 2, 1, AS_OF),
    ]
    assert to_sorted_tuples(run_scoring(0.75)) == expected
    assert ScoreLog(spark, str(tmp_path / "log")).read().count() == 3
    retried_df = spark.read.json(f"{tmp_path}/batch-1/requests-2").select("requests.id")
    assert to_sorted_tuples(retried_df) == [(["b", "c"],)]


def test_training_supports_arbitrary_export_schema(spark, tmp_path):
    lines = ["Score,Won,Lead Report Deal.Size,Unused,Ref,Seats,Leak"]
    lines += [
        f"s{n % 3},{int(n % 9 > 4)},{n % 9}.5,,r{n},{n or 'junk'},1" for n in range(200)
    ]
    lines += ["s0,7,1.5,,bad,1,1", "s0,1,1.5,,r0,1,1", "too,few"]
    (tmp_path / "export").mkdir()
    (tmp_path / "export/leads.csv").write_text("\n".join(lines))
    column_args = ("ref", "won", ["leak"], ["deal.size", "gone"])
    job_args = (spark, f"{tmp_path}/export", str(tmp_path), *column_args)
    metrics = {
        row.model_name: row
        for row in training.train_on_any_columns(*job_args).collect()
    }
    assert (metrics["bayes"][1:5], metrics["tree"][1:5]) == (
        (1, 0, 160, 40),
        (1, 2, 160, 40),
    )
    assert all(row.auc > 0.95 for row in metrics.values()) and len(metrics) == 4
    assert StoredTable(spark, f"{tmp_path}/quarantine").read().count() == 2
    metadata = ModelStore(spark, f"{tmp_path}/models").table("enet").notes
    assert (metadata["label"], metadata["predictor_types"]["seats"]) == (
        "won",
        "string",
    )


def test_candidate_model_is_promoted_only_if_better(spark, small_data, tmp_path):
    def run_refresh(crm_dir):
        report_df = training.refresh_model(spark, crm_dir, COHORT, model_store, "m")
        return (
            dict(to_sorted_tuples(report_df.select("model_role", "deployed"))),
            model_store.table("m").version,
        )

    model_store = ModelStore(spark, str(tmp_path / "models"))
    model_store.save(
        "m", NaiveBayes.fit(table(spark, "training_leads", [{"meeting": 0}]))
    )
    assert run_refresh(write_tables(tmp_path / "empty")) == ({"current": True}, 1)
    assert run_refresh(small_data) == ({"current": False, "candidate": True}, 2)
    assert run_refresh(small_data) == ({"current": True, "candidate": False}, 2)
