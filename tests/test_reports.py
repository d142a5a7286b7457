"""Tests for report ordering, parameters and layout, which row-set comparisons do not cover."""

import pytest

from hireledger import DEPARTMENTS, HIRES, JOBS
from hireledger.jobs.publishing import HIRES_BY_YEAR, publish_hires_by_year
from hireledger.plans import reports
from hireledger.queries import all_queries, feed_sql, reports_sql, streams_sql
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_ids,
    local_path,
    rows,
    run_sql,
    to_tuples,
)

BOUNDARY_DATETIMES = [
    "2019-01-01T01:00:00+05:00",
    "2019-03-31T23:59:59.9Z",
    "2019-04-01",
    "2019-12-31T23:30-05:00",
]


def _make_hires_df(spark, *hires: tuple[str, int]):
    return make_df(
        spark, HIRES, [(i, "x", text, dept, 1) for i, (text, dept) in enumerate(hires)]
    )


@pytest.mark.parametrize(
    "name", ["hires_by_quarter", "hires_by_quarter_local", "migrate_and_report"]
)
def test_quarterly_reports_are_sorted_by_code_point(spark, sample_dir, name):
    actual = rows(all_queries()[name](spark, sample_dir))
    assert len(actual) > 100 and actual == sorted(actual)


@pytest.mark.parametrize(
    "name",
    [
        "departments_above_average",
        "departments_above_average_local",
        "ingest_and_rank_departments",
    ],
)
def test_department_reports_are_sorted_by_hires_descending(spark, sample_dir, name):
    actual = rows(all_queries()[name](spark, sample_dir))
    assert len(actual) > 10 and actual == sorted(
        actual, key=lambda row: (-row[2], row[0])
    )


@pytest.mark.parametrize(
    ("year", "clock", "quarters"),
    [
        (2018, "utc", (0, 0, 0, 1)),
        (2019, "utc", (1, 1, 0, 0)),
        (2020, "utc", (1, 0, 0, 0)),
        (2019, "local", (2, 1, 0, 1)),
    ],
)
def test_utc_offsets_shift_hires_across_year_boundaries(spark, year, clock, quarters):
    hires_df = _make_hires_df(
        spark, *((text, 1 + i % 2) for i, text in enumerate(BOUNDARY_DATETIMES))
    )
    same_name_depts_df = make_df(spark, DEPARTMENTS, [(1, "Archives"), (2, "Archives")])
    jobs_df = make_df(spark, JOBS, [(1, "Clerk")])
    report_df = reports.hires_by_quarter(
        hires_df, same_name_depts_df, jobs_df, year, clock
    )
    assert rows(report_df) == [("Archives", "Clerk", *quarters)]


def test_above_average_is_strict_and_counts_departments_without_hires(spark):
    hires_df = _make_hires_df(
        spark, ("2021-05-05", 1), ("2021-05-05", 2), ("2021-05-05", 99)
    )
    hiring_depts = [(1, "A"), (2, "B")]
    assert reports.departments_above_average(
        hires_df, make_df(spark, DEPARTMENTS, hiring_depts)
    ).isEmpty()
    all_depts_df = make_df(spark, DEPARTMENTS, [*hiring_depts, (3, "Idle")])
    assert rows(reports.departments_above_average(hires_df, all_depts_df)) == [
        (1, "A", 1),
        (2, "B", 1),
    ]


def test_unknown_clock_raises(spark):
    with pytest.raises(ValueError, match="unknown clock"):
        reports.filter_dated_hires(_make_hires_df(spark), clock="solar")


def test_publish_is_idempotent_and_partitions_by_year(spark, store):
    with store.load() as load:
        load.append(
            HIRES,
            _make_hires_df(
                spark, *((text, 1) for text in [*BOUNDARY_DATETIMES, "20190101"])
            ),
        )
    assert publish_hires_by_year(store) == publish_hires_by_year(store) == 5
    [folder] = store.folders(HIRES_BY_YEAR)
    years = sorted(
        path.name.split("=")[1] for path in local_path(folder).glob("hire_year=*")
    )
    assert years == ["2018", "2019", "2020", "__HIVE_DEFAULT_PARTITION__"]
    assert read_ids(store, HIRES_BY_YEAR) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize(
    ("name", "sql", "option", "default", "chosen"),
    [
        ("top_jobs_per_department", reports_sql, {"k": 1}, "<= 3", "<= 1"),
        ("monthly_hiring_trend", reports_sql, {"year": 2019}, "2021", "2019"),
        ("refresh_quarter_report", reports_sql, {"year": 2020}, "2021", "2020"),
        (
            "high_reject_batches",
            feed_sql,
            {"threshold": 0.5},
            "z_score > 3",
            "z_score > 0.5",
        ),
        ("stream_daily_hires", streams_sql, {"late_days": 35}, "30 DAY", "35 DAY"),
        ("stream_held_hires", streams_sql, {"hold_hours": 6}, "24 HOUR", "6 HOUR"),
    ],
)
def test_parameters_take_effect(spark, hostile_dir, name, sql, option, default, chosen):
    default_sql = getattr(sql, name.upper())
    expected = run_sql(hostile_dir, default_sql.replace(default, chosen))
    assert set(to_tuples(expected)) != set(to_tuples(run_sql(hostile_dir, default_sql)))
    assert_same_rows(
        all_queries()[name](spark, hostile_dir, **option).toArrow(), expected
    )
