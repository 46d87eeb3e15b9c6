"""Tests for stored tables, the score log and the shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from leadlight.runtime import CHECKPOINT_SETTING, materialize, get_shared_folder
from leadlight.sources import files
from leadlight.sources.score_log import ScoreLog
from leadlight.sources.stored import ConcurrentWriteError, StoredTable, write_table
from tests.support import make_dataframe, stopping_at, table, to_sorted_tuples


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_reopens_at_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    for version in range(1, 7):
        StoredTable(spark, str(tmp_path)).append(
            spark.range(version, version + 1), last=version
        )
        reopened = StoredTable(spark, str(tmp_path))
        assert (reopened.version, reopened.notes) == (version, {"last": version})
    assert ids(reopened.read()) == [1, 2, 3, 4, 5, 6]


def test_append_overwrites_only_the_named_part(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.append(spark.range(2), "may")
    stored_table.append(spark.range(5, 6), "june")
    stored_table.append(spark.range(8, 9), "may")
    assert (ids(stored_table.read()), ids(stored_table.read(["june"]))) == ([5, 8], [5])


def test_failure_before_commit_preserves_previous_version(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    original_df = stored_table.replace(spark.range(3))
    with stopping_at(files, "move"):
        stored_table.replace(original_df.selectExpr("id + 10 AS id"))
    reopened = StoredTable(spark, str(tmp_path))
    assert ids(reopened.read()) == [0, 1, 2]
    assert ids(reopened.replace(original_df.selectExpr("id + 10 AS id"))) == [
        10,
        11,
        12,
    ]
    assert ids(original_df) == [0, 1, 2]
    unused_folders = reopened.unused_folders()
    assert len(unused_folders) == 2
    assert not any(
        folder in file
        for folder in unused_folders
        for file in reopened.read().inputFiles()
    )


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(2))


def test_append_unseen_is_idempotent(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    for row_count in (2, 4, 4):
        stored_table.append_unseen(spark.range(row_count), "id")
    assert (ids(stored_table.read()), stored_table.version) == ([0, 1, 2, 3], 2)


def test_append_unseen_compacts_at_part_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("leadlight.sources.stored.MAX_GATHERED_PARTS", 3)
    stored_table = StoredTable(spark, str(tmp_path))
    for row_count in range(1, 5):
        stored_table.append_unseen(spark.range(row_count), "id")
    assert (ids(stored_table.read()), len(stored_table.parts)) == ([0, 1, 2, 3], 2)


def test_rerun_overwrites_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    write_table(spark.range(5), str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    assert ids(write_table(spark.range(1), str(tmp_path))) == [0]
    assert paths_before < set(tmp_path.rglob("*"))


def test_score_log_continues_numbering_from_imported_history(spark, tmp_path):
    created_at = datetime(2025, 3, 9, 2, 30, 0, 500)
    history = [
        {"id": 40, "batch_no": 7, "created_at": created_at},
        {"id": 90, "lead_id": "a"},
    ]
    log = ScoreLog(spark, str(tmp_path))
    assert (log.next_batch_no, log.mark) == (1, None)
    log.import_history(table(spark, "score_log", history))
    imported_rows = to_sorted_tuples(log.read())

    log = ScoreLog(spark, str(tmp_path))
    assert (log.next_batch_no, log.mark) == (8, created_at)
    for batch_no in (8, 3):
        scores = [("a", 0.5, batch_no)] * 20
        log.append(
            make_dataframe(spark, "lead_id string, score double, batch_no long", scores)
        )
    assert len(set(ids(log.read()))) == 42
    assert to_sorted_tuples(log.read().filter("id <= 90")) == imported_rows
    assert log.next_batch_no == 9
    with pytest.raises(FileExistsError):
        log.import_history(table(spark, "score_log", history))


def test_compaction_merges_unnamed_parts_and_preserves_named_parts(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    for batch_id, part_name in enumerate([None, "may", None]):
        stored_table.append(
            spark.range(batch_id, batch_id + 1), part_name, delivery=batch_id
        )
    stored_table.compact()
    assert (stored_table.parts, stored_table.notes) == (
        ["may", "commit-4"],
        {"delivery": 2},
    )
    assert to_sorted_tuples(stored_table.read()) == [(0,), (1,), (2,)]


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        path.startswith(checkpoint_uri) for path in written_files
    )


def test_shared_folder_defaults_to_warehouse_subdirectory():
    session, checkpoint_dirs = Mock(), [None]
    session.conf.get.side_effect = {"spark.sql.warehouse.dir": "hdfs:/warehouse"}.get
    session.sparkContext.getCheckpointDir.side_effect = lambda: checkpoint_dirs[-1]
    session.sparkContext.setCheckpointDir.side_effect = checkpoint_dirs.append
    assert get_shared_folder(session) == "hdfs:/warehouse/leadlight-scratch"
