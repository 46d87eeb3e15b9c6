"""End-to-end CLI tests, from raw CRM tables to logged scores."""

import inspect
import shlex
import shutil
from datetime import datetime

import pytest

from leadlight import cli
from leadlight.sources.score_log import ScoreLog
from leadlight.sources.stored import StoredTable


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(shlex.split(command))


def test_every_command_parameter_is_a_documented_option():
    param_names = {
        name
        for job in cli.COMMANDS.values()
        for name in inspect.signature(job).parameters
    }
    assert param_names == {"spark", *cli.OPTIONS}


def test_timestamps_are_parsed_as_utc():
    noon = datetime(2025, 8, 15, 12)
    assert (
        cli.utc_moment("2025-08-15T05:00-07:00")
        == cli.utc_moment("2025-08-15 12:00")
        == noon
    )


def test_reports_missing_required_option(run, capsys):
    with pytest.raises(SystemExit):
        run("build-features --data tables")
    assert "required: --table" in capsys.readouterr().err


def test_build_publish_and_score(spark, run, small_data, tmp_path, capsys):
    features_arg = f"--table {tmp_path}/features"
    models_arg = f"--models {tmp_path}/models"
    log_arg = f"--log {tmp_path}/log"
    quarantine_arg = f"--quarantine {tmp_path}/rejected"
    feed_path = f"{small_data}/scoring_feed.parquet"
    run(f"build-features --data {small_data} {features_arg} --as-of 2025-08-15T12:00")
    run(f"publish {features_arg} {models_arg}")
    run(f"import-log --history {small_data}/score_log.parquet {log_arg}")
    batch_no = ScoreLog(spark, f"{tmp_path}/log").next_batch_no
    run(f"score --feed {feed_path} {models_arg} {log_arg} {quarantine_arg}")
    assert f"batch-{batch_no}" in capsys.readouterr().out

    (tmp_path / "inbox").mkdir()
    shutil.copy(feed_path, tmp_path / "inbox")
    run(
        f"stream-scores --inbox {tmp_path}/inbox --table {tmp_path}/streamed {models_arg} {quarantine_arg}"
    )
    streamed_df = (
        StoredTable(spark, f"{tmp_path}/streamed").read().select("lead_id", "score")
    )
    logged_df = (
        ScoreLog(spark, f"{tmp_path}/log").read().filter(f"batch_no = {batch_no}")
    )
    assert (
        logged_df.count() > 0
        and logged_df.select("lead_id", "score").subtract(streamed_df).isEmpty()
    )


def test_report_respects_as_of_time(spark, run, small_data, tmp_path):
    path_args = f"--data {small_data} --output {tmp_path}"
    run(f"report --query crm.cohort_outcomes {path_args} --as-of 2025-03-15")
    latest_month_df = (
        StoredTable(spark, str(tmp_path)).read().selectExpr("string(max(local_month))")
    )
    assert latest_month_df.first()[0] == "2024-11-01"


@pytest.mark.parametrize(
    ("command", "arriving", "options"),
    [
        (
            "stream-replies",
            "scoring_replies",
            "--quarantine {tmp}/rejected --table {tmp}/kept",
        ),
        ("stream-touches", "campaign_members", "--data {data} --table {tmp}/kept"),
        ("stream-companies", "crm_leads", "--table {tmp}/kept"),
        ("stream-monitor", "score_log", "--table {tmp}/kept"),
        ("stream-model", "training_leads", "--models {tmp} --model kept"),
    ],
)
def test_streaming_commands_process_inbox_files(
    spark, run, small_data, tmp_path, command, arriving, options
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_data}/{arriving}.parquet", tmp_path / "inbox")
    run(
        f"{command} --inbox {tmp_path}/inbox {options.format(tmp=tmp_path, data=small_data)}"
    )
    assert StoredTable(spark, f"{tmp_path}/kept").read().count() > 0
