"""Tests for migration and batch ingestion: stored rows, reject logs and counts (synthetic data)."""

import json
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest

from hireledger import DEPARTMENTS, HIRES, JOBS
from hireledger.jobs import migration
from hireledger.jobs.answers import RESPONSES
from hireledger.jobs.ingest import (
    RequestCounts,
    ingest_feed,
    ingest_requests,
    process_requests,
)
from hireledger.jobs.migration import LineCounts, migrate
from hireledger.sources.dataset import FEED, REQUESTS
from tests.helpers import row_multiset, make_df, read_ids, read_log_lines, request, rows
from tests.hostile import START

CSV_EXPORTS = {
    "departments.csv": "id,department\r\n1,Old name\r\n001,Archives,extra\r\n2, \r\n",
    "jobs.csv": "1,Clerk",
    "hired_employees.csv": (
        "7,Zoë 𠮷田,2021-01-05,2,1\n"
        '7," Ana\nLind",2021-01-05,1,1\n'
        "\n"
        "+7,Too late,2021-01-05,1,1\n"
        "8,Bo Ek,20210105,1,1,extra\n"
    ),
}
EXPECTED_REJECTS = [
    ("departments", 1, ["id", "department"], "id is not a valid integer"),
    ("departments", 4, ["2", " "], "missing id or department name"),
    (
        HIRES.name,
        1,
        ["7", "Zoë 𠮷田", "2021-01-05", "2", "1"],
        "department_id 2 does not exist",
    ),
    (HIRES.name, 3, [], "missing required field: id"),
    (HIRES.name, 4, ["+7", "Too late", "2021-01-05", "1", "1"], "id already exists"),
]


@pytest.fixture
def run_migration(spark, store, tmp_path):
    for name, text in CSV_EXPORTS.items():
        (tmp_path / name).write_bytes(text.encode())
    return partial(migrate, spark, str(tmp_path), store.table_dir, store.log_dir)


def _read_log_entries(store, *keys: str) -> list[tuple]:
    entries = (json.loads(line) for line in read_log_lines(store))
    return sorted(tuple(entry[key] for key in keys) for entry in entries)


def _assert_migrated(store) -> None:
    assert rows(store.read(DEPARTMENTS)) == [(1, "Archives")]
    assert sorted(rows(store.read(HIRES))) == [
        (7, " Ana\nLind", "2021-01-05", 1, 1),
        (8, "Bo Ek", "20210105", 1, 1),
    ]


def test_migration_loads_valid_rows_and_logs_rejects(store, run_migration):
    assert run_migration() == {
        "departments": LineCounts(loaded=2, rejected=2),
        "jobs": LineCounts(loaded=1, rejected=0),
        "hired_employees": LineCounts(loaded=2, rejected=3),
    }
    _assert_migrated(store)
    assert (
        _read_log_entries(store, "table", "line_no", "record", "reason")
        == EXPECTED_REJECTS
    )
    assert any("Zoë 𠮷田" in line for line in read_log_lines(store))
    for (timestamp,) in _read_log_entries(store, "timestamp"):
        assert timestamp.endswith("+00:00")
        assert datetime.now(timezone.utc) - datetime.fromisoformat(
            timestamp
        ) < timedelta(minutes=10)


def test_migration_rerun_leaves_tables_unchanged_and_appends_to_log(
    store, run_migration
):
    run_migration()
    first_log = read_log_lines(store)
    assert run_migration()["hired_employees"] == LineCounts(loaded=0, rejected=5)
    _assert_migrated(store)
    assert read_log_lines(store)[: len(first_log)] == first_log


def test_migration_resumes_after_partial_run_and_crash(
    store, run_migration, monkeypatch
):
    run_migration(run_id="move", through_line=2)
    committed_dirs = store.folders(HIRES)
    original_ingest = migration.ingest_hire_export

    def write_then_crash(*args):
        original_ingest(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(migration, "ingest_hire_export", write_then_crash)
        run_migration(run_id="move")
    assert read_ids(store, HIRES) == [7]

    assert run_migration(run_id="move")["hired_employees"] == LineCounts(
        loaded=1, rejected=2
    )
    assert set(run_migration(run_id="move").values()) == {LineCounts()}
    _assert_migrated(store)
    assert store.folders(HIRES)[:1] == committed_dirs
    assert (
        _read_log_entries(store, "table", "line_no", "record", "reason")
        == EXPECTED_REJECTS
    )


def test_migration_crash_preserves_committed_line_ranges(
    store, run_migration, monkeypatch
):
    original_ingest = migration.ingest_hire_export

    def crash_after_first_hire_commit(load, lines_df):
        if read_ids(store, HIRES):
            raise ConnectionError
        return original_ingest(load, lines_df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(migration, "ingest_hire_export", crash_after_first_hire_commit)
        run_migration(run_id="move", lines_per_commit=3)
    assert read_ids(store, HIRES) == [7]
    run_migration(run_id="move")
    _assert_migrated(store)
    assert (
        _read_log_entries(store, "table", "line_no", "record", "reason")
        == EXPECTED_REJECTS
    )


def test_resume_fails_on_shifted_lines_and_loads_appended_lines(
    store, run_migration, tmp_path
):
    run_migration(run_id="move", through_line=2)
    export_path = tmp_path / "hired_employees.csv"
    new_line = "9,Cy,2021-01-05,1,1\n"
    export_path.write_text(new_line + CSV_EXPORTS[export_path.name])
    with pytest.raises(ValueError, match="no longer what it loaded"):
        run_migration(run_id="move")
    export_path.write_text(CSV_EXPORTS[export_path.name] + new_line)
    run_migration(run_id="move")
    assert read_ids(store, HIRES) == [7, 8, 9]


def test_writes_response_for_every_request(spark, stocked, tmp_path):
    requests = [
        request(1, JOBS, ("1", "Again"), (2, "Guide")),
        (
            2,
            START,
            "jobs",
            '{"records": [{"id": 3, "job": "x"}, 1e5, {"id": null}, null]}',
        ),
        (3, START, "jobs", "{"),
        (4, START, "people", "{}"),
    ]
    counts = process_requests(
        stocked, make_df(spark, REQUESTS, requests), str(tmp_path / "answers")
    )
    assert counts == RequestCounts(inserted=1, rejected=1, refused=3)
    lines_per_file = (
        file.read_text().splitlines() for file in (tmp_path / "answers").glob("*.json")
    )
    duplicate = {
        "record_index": 0,
        "reason": "id already exists",
        "record": {"id": 1, "job": "Again"},
    }
    errors = [
        (1, "not an object"),
        (2, "invalid id"),
        (2, "missing job"),
        (3, "not an object"),
    ]
    assert sorted(
        tuple(json.loads(line).values()) for lines in lines_per_file for line in lines
    ) == [
        (1, 201, 1, 1, [duplicate]),
        (
            2,
            422,
            0,
            0,
            [{"record_index": index, "reason": reason} for index, reason in errors],
        ),
        (3, 422, 0, 0, [{"reason": "invalid body"}]),
        (4, 404, 0, 0, []),
    ]


def test_duplicate_catalog_id_does_not_duplicate_hires(spark, stocked):
    with stocked.load() as load:
        load.append(DEPARTMENTS, make_df(spark, DEPARTMENTS, [(1, "Twin")]))
    _process_requests(
        spark, stocked, request(1, HIRES, (2, "Bo Ek", "2021-01-05", 1, 1))
    )
    assert read_ids(stocked, HIRES) == [1, 2]


def _process_requests(spark, store, *requests: tuple):
    with store.load() as load:
        results = ingest_requests(load, make_df(spark, REQUESTS, requests))
    return {
        name: (stats.inserted, stats.invalid, stats.duplicate)
        for name, stats in results.items()
    }


def test_requests_are_processed_in_order(spark, store):
    hire = (5, "Bo Ek", "2021-01-05", 1, 1)
    requests = [
        request(1, JOBS, (1, "  "), (1, "Again")),
        request(2, HIRES, hire),
        request(3, DEPARTMENTS, (1, "Archives")),
        request(4, HIRES, (5, " ", "x", 1, 1), hire, hire),
        request(5, HIRES, (6, *hire[1:]), (7.5, *hire[1:])),
        (6, START, "people", "{}"),
    ]
    expected_counts = {
        "departments": (1, 0, 0),
        "jobs": (1, 0, 1),
        "hired_employees": (1, 2, 1),
    }
    assert _process_requests(spark, store, *requests) == expected_counts
    assert sorted(rows(store.read(RESPONSES))) == [
        *((1, 201, 1, 1), (2, 201, 0, 1), (3, 201, 1, 0), (4, 201, 1, 2)),
        *((5, 422, 0, 0), (6, 404, 0, 0)),
    ]
    fields = dict(zip(HIRES.columns, hire))
    assert _read_log_entries(
        store, "request_id", "record_index", "record", "reason"
    ) == [
        (1, 1, {"id": 1, "job": "Again"}, "id already exists"),
        (2, 0, fields, "department_id 1 does not exist"),
        (4, 0, fields | {"name": " ", "datetime": "x"}, "missing required field: name"),
        (4, 2, fields, "id already exists"),
    ]
    assert [
        inserted for inserted, *_ in _process_requests(spark, store, *requests).values()
    ] == [0, 0, 0]
    assert rows(store.read(HIRES, "request_id")) == [(*hire, 4)]


def test_redelivered_feed_record_is_processed_once(spark, stocked):
    valid = (1, 0, START, "2", "Bo Ek", "2021-01-05", "1", "1")
    invalid = (2, 0, START, "3", None, "2021-01-05", "1", "1")
    resubmitted = (3, *valid[1:])
    for batch in ([valid, invalid, invalid], [], [invalid, valid, resubmitted]):
        with stocked.load() as load:
            ingest_feed(load, make_df(spark, FEED, batch))
    assert read_ids(stocked, HIRES) == [1, 2]
    assert _read_log_entries(stocked, "seq", "record") == [
        (record[0], dict(zip(HIRES.columns, record[3:])))
        for record in (invalid, resubmitted)
    ]
    assert row_multiset(stocked.rejects().select("reason")).total() == 2


def test_null_request_id_fails_load(spark, stocked):
    with pytest.raises(Exception, match="every record needs its request_id"):
        _process_requests(
            spark,
            stocked,
            request(1, JOBS, (2, "Guide")),
            request(None, JOBS, (3, "Cook")),
        )
    assert read_ids(stocked, JOBS) == [1]
