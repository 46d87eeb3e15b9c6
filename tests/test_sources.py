"""Tests for the CSV export, scoring feed, JSON reports and model server requests."""

import io
import json
import os
import random
import urllib.error
import urllib.request
from datetime import datetime

import pytest
from leadlight.plans.scoring import load_feed, load_reports
from leadlight.plans.training import load_deduplicated_leads
from leadlight.schema import SchemaError
from leadlight.sources import training_csv
from leadlight.sources.feed import (
    filter_accepted_records,
    parse_feed,
    read_feed,
    rejected_records,
)
from leadlight.sources.model_server import HttpTransport, ModelServer
from leadlight.sources.stored import StoredTable
from tests.awkward import make_csv_header, make_csv_line, make_feature_row
from tests.support import assert_same_rows, table, to_sorted_tuples

LEAD = {"lead_id": "a", "meeting": 1, "opportunity": 0}
NOON = datetime(2025, 8, 15, 12)


def make_training_csv_df(spark, *lines):
    rows = [
        {"file_name": "f", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    return table(spark, "training_csv", rows)


def test_export_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "a",
        " ",
        '"',
        ",",
        "\\",
        "#",
        "\t",
        "\0",
        "é",
        "📊",
        "'",
        "\r",
        "\n",
        "\r\n",
        "00",
    ]

    def make_random_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 5)))

    leads = [
        make_feature_row(rng, f"{make_random_text()}{n}")
        | {"state": make_random_text(), "number_of_employees": make_random_text()}
        for n in range(2_000)
    ]
    features_df = table(spark, "training_leads", leads)
    training_csv.write_export(features_df.limit(5), str(tmp_path))
    training_csv.write_export(features_df, str(tmp_path))
    expected_df = features_df.replace(["", "NA"], None)
    assert_same_rows(training_csv.read_export(spark, str(tmp_path)), expected_df)
    headers = {path.read_text().partition("\n")[0] for path in tmp_path.rglob("*.csv")}
    assert headers == {make_csv_header()}


def test_export_is_standard_csv_and_is_validated_on_load(spark, tmp_path):
    export_dir = tmp_path / "export"
    quarantine_path = str(tmp_path / "quarantine")
    leads = [LEAD, LEAD | {"meeting": 0}, LEAD | {"lead_id": "b", "meeting": 7}]
    for _ in range(2):
        training_csv.write_export(
            table(spark, "training_leads", leads).coalesce(1), str(export_dir)
        )
    assert (
        spark.read.csv(str(export_dir), header=True, recursiveFileLookup=True).count()
        == 3
    )
    assert to_sorted_tuples(
        load_deduplicated_leads(spark, str(export_dir), quarantine_path).select(*LEAD)
    ) == [("a", 1, 0)]
    assert to_sorted_tuples(
        StoredTable(spark, quarantine_path).read().select("line_no")
    ) == [(4,)]

    (export_dir / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        training_csv.write_export(
            table(spark, "training_leads", leads), str(export_dir)
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 3_000)]
    (tmp_path / "unix.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "windows.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    lines_pdf = training_csv.read_lines(session, str(tmp_path)).toPandas()
    assert lines_pdf["file_name"].nunique() == 2
    for _, file_pdf in lines_pdf.groupby("file_name"):
        assert sorted(zip(file_pdf["line_no"], file_pdf["line"])) == list(
            enumerate(lines, 1)
        )


def test_invalid_lines_are_rejected_with_reason(spark):
    # Synthetic malformed lines.
    expected_reasons = {
        "": "not 38 well-formed cells",
        "," * 30_000: "not 38 well-formed cells",
        make_csv_line(LEAD, state='"open'): "not 38 well-formed cells",
        make_csv_line(LEAD, lead_id="NA"): "no lead id",
        make_csv_line(LEAD, meeting="2"): "a label is not 0 or 1",
        make_csv_line(LEAD, meeting="+1"): "a label is not 0 or 1",
        make_csv_line(LEAD, cto="1x"): "junk in a numeric cell",
        make_csv_line(LEAD, cto="3000000000"): "junk in a numeric cell",
    }
    parsed_df = training_csv.parse_lines(
        make_training_csv_df(
            spark, make_csv_header(), make_csv_line(LEAD), *expected_reasons
        )
    )
    assert [
        row.line_no for row in training_csv.filter_accepted_lines(parsed_df).collect()
    ] == [2]
    assert {
        r.line: r.reason for r in training_csv.rejected_lines(parsed_df).collect()
    } == expected_reasons


def test_header_mismatch_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="boss"):
        training_csv.parse_lines(
            make_training_csv_df(spark, make_csv_header().replace("Founder", "Boss"))
        )


def test_single_value_widens_inferred_column_type(spark):
    lines_df = make_training_csv_df(
        spark, "Lead Report A B,C,D,E", "1,1,1,", '-2,2.5,2 ,"NA"', "1,x"
    )
    assert to_sorted_tuples(training_csv.profile_columns(lines_df)) == [
        (1, "a_b", "integer", 0, 2),
        (2, "c", "decimal", 0, 2),
        (3, "d", "text", 0, 2),
        (4, "e", "empty", 2, 0),
    ]


def test_invalid_feed_records_are_rejected_with_reason(spark):
    # Synthetic malformed payloads.
    payloads = [
        '{"lead_id": "a", "vp": 1, "vp": 1}',
        None,
        '{"lead_id": "b"',
        '{"lead_id": ""}',
    ]
    rows = [{"feed_id": n, "payload": payload} for n, payload in enumerate(payloads)]
    parsed_df = parse_feed(table(spark, "scoring_feed", rows + rows[1:]))
    assert to_sorted_tuples(
        filter_accepted_records(parsed_df).select("lead_id", "vp")
    ) == [("a", 1)]
    assert to_sorted_tuples(
        rejected_records(parsed_df).select("feed_id", "reason", "payload")
    ) == [
        (1, "no payload", None),
        (2, "not a complete JSON object", payloads[2]),
        (3, "no lead id", payloads[3]),
    ]


def test_parse_feed_requires_single_object_and_preserves_numeric_literals(spark):
    # Synthetic payloads; the first two are trailing fragments of JSON arrays.
    payloads = [
        '{"lead_id":"a"},{"lead_id":"b"}]',
        '{"lead_id":"a"},null] junk',
        '{"lead_id": 12345678901234567890.5, "lead_report.state": 1.50, "country": "x: 1.0"}',
    ]
    rows = [{"feed_id": n, "payload": payload} for n, payload in enumerate(payloads)]
    accepted_df = filter_accepted_records(
        parse_feed(table(spark, "scoring_feed", rows))
    )
    expected = [("12345678901234567890.5", "1.50", "x: 1.0")]
    assert (
        to_sorted_tuples(accepted_df.select("lead_id", "state", "country")) == expected
    )


def test_rejected_records_from_each_feed_directory_are_quarantined_once(
    spark, tmp_path
):
    for name in ("one", "two", "two"):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "feed.json").write_text("made-up junk")
        load_feed(read_feed(spark, str(tmp_path / name)), f"{tmp_path}/quarantine")
    origins = [
        row.origin
        for row in StoredTable(spark, f"{tmp_path}/quarantine").read().collect()
    ]
    assert sorted(origin[-17:] for origin in origins) == [
        "one/feed.json:1:1",
        "two/feed.json:1:1",
    ]


def test_load_reports_parses_multiline_json_and_quarantines_malformed_files(
    spark, tmp_path
):
    # Synthetic reports, most of them malformed.
    items = [{"lead_report.lead_id": "a", "vp": "1"}, 7, None, '{"lead_id": "x"}', {}]
    reports = {
        "good one.json": json.dumps([*items, {"lead_id": "a"}], indent=2),
        "none.json": " [\n] ",
        "cut.json": '[{"lead_id": "b"}',
        "twice.json": '[{"lead_id": "b"}], []',
        "object.json": '{"lead_id": "b"}',
        "zero bytes.json": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in reports.items():
        (tmp_path / "in" / name).write_text(text)
    accepted_df = load_reports(spark, f"{tmp_path}/in", f"{tmp_path}/quarantine")
    expected = [("good one", 1, "a", 1), ("good one", 6, "a", None)]
    assert (
        to_sorted_tuples(accepted_df.select("report_name", "item_no", "lead_id", "vp"))
        == expected
    )
    rejected_df = (
        StoredTable(spark, f"{tmp_path}/quarantine")
        .read()
        .select("report_name", "item_no")
    )
    file_rejections = {
        (name, None) for name in ("cut", "twice", "object", "zero bytes")
    }
    assert set(to_sorted_tuples(rejected_df)) == file_rejections | {
        ("good one", n) for n in (2, 3, 4, 5)
    }


def test_read_feed_orders_files_by_modification_time(spark, tmp_path):
    # A JSON array report, then a JSON Lines file with one synthetic malformed record.
    reports = {
        "z.json": '[{"lead_report.lead_id": "a", "vp": 0}, {"lead_id": "b"}]',
        "a.json": '{"lead_id": "a", "vp": 1}\n\n[{"lead_id": "c"\n',
    }
    for hour, (name, text) in enumerate(reports.items()):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (0, 3600 * (hour + 1)))
    parsed_df = parse_feed(read_feed(spark, str(tmp_path)))
    assert to_sorted_tuples(
        parsed_df.selectExpr("feed_id", "hour(fetched_at)", "lead_id", "vp", "reason")
    ) == [
        (1, 1, "a", 0, None),
        (2, 1, "b", None, None),
        (3, 2, "a", 1, None),
        (4, 2, None, None, "not a complete JSON object"),
    ]


@pytest.mark.parametrize(
    ("answers", "outcome"),
    [
        ([200], (1, 200)),
        ([None, 503, 200], (3, 200)),
        ([400], (1, 400)),
        ([500, 500, 500], (3, 500)),
        ([429, None, None], (3, None)),
    ],
)
def test_only_transient_failures_are_retried(monkeypatch, answers, outcome):
    pending_statuses = list(answers)

    def fake_urlopen(request, timeout):
        assert (request.method, request.data) == ("POST", '{"é": 1}'.encode())
        status = pending_statuses.pop(0)
        response = io.BytesIO(b"reply")
        if status is None:
            raise TimeoutError
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, response)
        response.status = status
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    server = ModelServer(
        HttpTransport("http://models.example/batch"), 3, first_pause_seconds=0
    )
    assert server.exchange('{"é": 1}')[:2] == outcome
    assert not pending_statuses
