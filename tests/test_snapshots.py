"""Tests for backup, restore and the other hire recovery jobs. All records are synthetic."""

import json
import shutil

import pytest

from hireledger import DEPARTMENTS, HIRES, JOBS
from hireledger.jobs.ingest import ingest_feed
from hireledger.jobs.recovery import recover, restore_missing_hires, retry_rejects
from hireledger.sources.dataset import FEED
from hireledger.sources.reject_log import read_log
from hireledger.storage.snapshots import (
    DuplicateIdsError,
    RestoreResult,
    backup_table,
    restore_all,
    restore_table,
    write_snapshot,
)
from tests.helpers import make_df, read_ids, local_path, read_log_lines, rows
from tests.hostile import START


@pytest.fixture
def backup_dir(tmp_path) -> str:
    return str(tmp_path / "not" / "there" / "yet")


def _replace_jobs(spark, store, *jobs: tuple) -> None:
    with store.load() as load:
        load.replace(JOBS, make_df(spark, JOBS, jobs))


def _read_avro_files(path: str) -> dict:
    return {file: file.read_bytes() for file in local_path(path).glob("*.avro")}


def test_restore_reverts_later_changes_and_is_idempotent(spark, stocked, backup_dir):
    path = backup_table(stocked, "jobs", backup_dir)
    original_files = _read_avro_files(path)
    _replace_jobs(spark, stocked, (1, "Renamed"), (2, "New"))
    for _ in range(2):
        assert restore_table(stocked, "jobs", backup_dir) == 1
        assert rows(stocked.read(JOBS)) == [(1, "Clerk")]
    assert _read_avro_files(path) == original_files


def test_snapshot_is_avro_container_with_fixed_schema(stocked, backup_dir):
    [content] = _read_avro_files(backup_table(stocked, "jobs", backup_dir)).values()
    fields = [{"name": "id", "type": "long"}, {"name": "job", "type": "string"}]
    assert content.startswith(b"Obj\x01")
    assert json.dumps(fields, separators=(",", ":")).encode() in content


def test_restore_defaults_to_latest_snapshot_after_backup_dir_is_moved(
    spark, stocked, tmp_path
):
    first_snapshot = backup_table(stocked, "jobs", str(tmp_path / "here"))
    _replace_jobs(spark, stocked, (2, "New"))
    backup_table(stocked, "jobs", str(tmp_path / "here"))
    assert restore_table(stocked, "jobs", path=first_snapshot) == 1 and read_ids(
        stocked, JOBS
    ) == [1]
    moved_dir = shutil.move(tmp_path / "here", tmp_path / "offsite")
    assert restore_table(stocked, "jobs", str(moved_dir)) == 1 and read_ids(
        stocked, JOBS
    ) == [2]


def test_restoring_empty_snapshot_truncates_only_its_table(spark, stocked, backup_dir):
    write_snapshot(make_df(spark, DEPARTMENTS, []), DEPARTMENTS, backup_dir)
    assert restore_table(stocked, "departments", backup_dir) == 0
    assert (read_ids(stocked, DEPARTMENTS), read_ids(stocked, HIRES)) == ([], [1])


def test_invalid_arguments_leave_table_unchanged(stocked, backup_dir):
    for job in (backup_table, restore_table):
        with pytest.raises(ValueError, match="unknown table: people"):
            job(stocked, "people", backup_dir)
    for source in ({"backup_dir": backup_dir}, {"path": backup_dir}):
        with pytest.raises(FileNotFoundError, match="no snapshot of jobs"):
            restore_table(stocked, "jobs", **source)
    with pytest.raises(ValueError, match="not a snapshot of jobs"):
        restore_table(
            stocked, "jobs", path=backup_table(stocked, "departments", backup_dir)
        )
    assert rows(stocked.read(JOBS)) == [(1, "Clerk")]


def test_32_bit_ids_round_trip_and_overflow_raises(spark, store, backup_dir):
    _replace_jobs(spark, store, (2**31 - 1, "Fits"))
    path = backup_table(store, "jobs", backup_dir, narrow_ids=True)
    [(file, content)] = _read_avro_files(path).items()
    assert b'"type":"int"' in content
    _replace_jobs(spark, store, (2**31, "Too wide"))
    with pytest.raises(Exception, match="id 2147483648 does not fit 32 bits"):
        backup_table(store, "jobs", backup_dir, narrow_ids=True)
    for source in ({"backup_dir": backup_dir}, {"path": str(file)}):
        assert restore_table(store, "jobs", **source) == 1 and read_ids(
            store, JOBS
        ) == [2**31 - 1]


def test_restore_finds_standalone_files_and_rejects_duplicate_ids(
    spark, stocked, backup_dir, tmp_path
):
    def write_avro_file(table, *records: tuple) -> None:
        path = write_snapshot(
            make_df(spark, table, records).coalesce(1), table, backup_dir, True
        )
        (tmp_path / f"{table.name}.avro").write_bytes(*_read_avro_files(path).values())

    write_avro_file(DEPARTMENTS, (5, "Grounds"))
    write_avro_file(
        JOBS, (2, "Guide"), (2, "Guide"), (3, "a"), (3, "b"), (3, "c"), (4, "Cook")
    )
    with pytest.raises(DuplicateIdsError, match="repeats 2 ids, such as 2"):
        restore_table(stocked, "jobs", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no snapshot of hired_employees"):
        restore_all(stocked, str(tmp_path))
    assert read_ids(stocked, DEPARTMENTS) == [1]

    write_avro_file(HIRES)
    results = restore_all(stocked, str(tmp_path))
    assert list(results.values()) == [
        RestoreResult(1),
        RestoreResult(None, 2),
        RestoreResult(0),
    ]
    assert [read_ids(stocked, table) for table in (DEPARTMENTS, JOBS, HIRES)] == [
        [5],
        [1],
        [],
    ]


def _make_feed_df(spark, *records: tuple):
    feed_rows = (
        (seq, 0, START, id_, "Bo Ek", "2021-02-01", "1", job_id)
        for seq, id_, job_id in records
    )
    return make_df(spark, FEED, feed_rows)


def test_recovery_replays_previously_ingested_records(spark, stocked, backup_dir):
    for table in (DEPARTMENTS, JOBS, HIRES):
        backup_table(stocked, table.name, backup_dir)
    feed_df = _make_feed_df(spark, (1, "1", "1"), (2, "2", "1"), (3, "3", "9"))
    for _ in range(2):
        result = recover(stocked, backup_dir, feed_df)
        assert result.restored == {"departments": 1, "jobs": 1, "hired_employees": 1}
        assert (result.replayed.inserted, result.replayed.rejected) == (1, 2)
        assert read_ids(stocked, HIRES) == [1, 2]


def test_restore_missing_hires_is_idempotent_and_preserves_existing_rows(
    spark, stocked
):
    backup_rows = [
        (1, "Old name", "2020-01-01", 1, 1),
        (2, "Bo", "20200101", 1, 1),
        (3, " ", "x", 1, 1),
    ]
    for expected in (1, 0):
        with stocked.load() as load:
            assert (
                restore_missing_hires(load, make_df(spark, HIRES, backup_rows)).inserted
                == expected
            )
    assert sorted(row[:2] for row in rows(stocked.read(HIRES))) == [
        (1, "Ana Lind"),
        (2, "Bo"),
    ]
    assert json.loads(read_log_lines(stocked)[0])["record"] == dict(
        zip(HIRES.columns, backup_rows[2])
    )


def test_rejects_can_be_retried_from_target_store_log(spark, stocked):
    with stocked.load() as load:
        ingest_feed(
            load, _make_feed_df(spark, (1, "2", "2"), (2, "3", "3"), (3, None, "2"))
        )
    original_log = read_log_lines(stocked)
    _replace_jobs(spark, stocked, (2, "Posted since"))
    with stocked.load() as load:
        result = retry_rejects(load, read_log(spark, stocked.log_folders()))
    assert (result.inserted, result.rejected, read_ids(stocked, HIRES)) == (
        1,
        2,
        [1, 2],
    )
    assert (
        read_log_lines(stocked)[:3] == original_log
        and len(read_log_lines(stocked)) == 5
    )
