"""Test the CLI end to end, from raw files to reports. All records are synthetic."""

import json

import pytest

from hireledger import JOBS
from hireledger.cli import main
from hireledger.sources.dataset import FEED, REQUESTS
from tests.helpers import request


@pytest.fixture
def run(spark, tmp_path, capsys):
    def invoke_cli(*args) -> list[dict]:
        assert main([*map(str, args), "--tables", str(tmp_path / "tables")]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return invoke_cli


def _write_json_folder(folder, table, row: tuple):
    folder.mkdir()
    (folder / "rows.json").write_text(
        json.dumps(dict(zip(table.columns, row)), default=str)
    )
    return folder


def test_store_lifecycle(run, tmp_path):
    (tmp_path / "departments.csv").write_text("1,Archives\n2,Grounds\n")
    (tmp_path / "jobs.csv").write_text("1,Clerk\n")
    (tmp_path / "hired_employees.csv").write_text(
        "1,Ana,2021-01-05,1,1\n2,Bo,2021-05-05,1,2\n"
    )
    requests_dir = _write_json_folder(
        tmp_path / "calls", REQUESTS, request(1, JOBS, (2, "Guide"))
    )
    record = (1, 1, "2021-08-06T00:00:00Z", "3", "Cy", "2021-08-05", "1", "1")
    feed_args = _write_json_folder(tmp_path / "feed", FEED, record), "--format", "json"
    backup_args = ("--backups", tmp_path / "backups")
    expected_retry_counts = [{"inserted": 1, "rejected": 0}]

    [counts] = run("migrate", "--data", tmp_path, "--logs", tmp_path / "logs")
    assert counts["hired_employees"] == {"loaded": 1, "rejected": 1}
    ingest_counts = run(
        "ingest",
        "requests",
        requests_dir,
        "--format",
        "json",
        "--answers",
        tmp_path / "out",
    )
    assert ingest_counts == [{"inserted": 1, "rejected": 0, "refused": 0}]
    assert any(
        '"status":201' in file.read_text() for file in (tmp_path / "out").glob("*.json")
    )
    assert run("retry", tmp_path / "logs") == expected_retry_counts
    assert run("load-csv", "jobs", tmp_path / "jobs.csv") == [
        {"loaded": 1, "rejected": 0}
    ]
    for table in ("departments", "jobs", "hired_employees"):
        run("backup", table, *backup_args)

    run(
        "stream",
        "feed",
        *feed_args,
        "--checkpoint",
        tmp_path / "progress",
        "--keep",
        "daily-hires"
    )
    assert run("live", "daily-hires") == [
        {"hire_day": "2021-08-05", "on_time": 1, "late": 0}
    ]
    assert run("compact")[0]["hired_employees"] == 3 and run("unused")[0]["unused"]
    assert run("restore", "hired_employees", *backup_args)[0]["restored"] == 2
    assert run("restore-all", *backup_args)[0]["jobs"] == {
        "records": 2,
        "repeated_ids": 0,
    }
    assert run("recover", *feed_args, *backup_args)[0]["inserted"] == 1
    assert run("publish")[0]["published"] == 3
    assert [tuple(row.values()) for row in run("report", "hires-by-quarter")] == [
        ("Archives", "Clerk", 1, 0, 1, 0),
        ("Archives", "Guide", 0, 1, 0, 0),
    ]
    [department_row] = run("report", "departments-above-average")
    assert department_row == {"id": 1, "department": "Archives", "hired": 3}


def test_query_writes_parquet_output(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "restore_impact", "--data", sample_dir, "--output", output]) == 0
    )
    assert spark.read.parquet(output).count() == 8


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["restore", "jobs", "--backups"], "no snapshot of jobs"),
        (["backup", "jobs", "--backups"], "no store in"),
        (["load-csv", "jobs"], "Path does not exist"),
        (["load-csv", "people"], "unknown table"),
    ],
)
def test_user_errors_print_message_and_exit_nonzero(
    spark, tmp_path, capsys, arguments, message
):
    assert (
        main([*arguments, str(tmp_path / "nowhere"), "--tables", str(tmp_path / "new")])
        == 1
    )
    assert message in capsys.readouterr().err
