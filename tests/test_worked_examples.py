"""Tests that compare query output on a small synthetic dataset with hand-computed results."""

import json
from collections import Counter
from datetime import datetime

import pytest

from hireledger import DEPARTMENTS, HIRES, JOBS
from hireledger.queries import all_queries
from hireledger.sources.dataset import EXPORTS, FEED, REJECT_LOG
from tests.helpers import row_multiset
from tests.hostile import write_dataset

MARCH = datetime(2021, 3, 31, 23, 59, 59)
APRIL = datetime(2021, 4, 1)


def _entry(day: int, record, reason: str, table: str = HIRES.name) -> str:
    return json.dumps(
        {
            "timestamp": f"2021-01-0{day}",
            "table": table,
            "record": record,
            "reason": reason,
        }
    )


DATA = {
    DEPARTMENTS: [(1, "Archives"), (2, "Grounds"), (3, "Idle"), (4, "Archives")],
    JOBS: [(1, "Clerk"), (2, "Guide")],
    HIRES: [
        (1, "Ana", "2021-01-05", 1, 1),
        (2, "Bo", "2021-03-31T23:30:00-05:00", 1, 2),
        (3, "Cy", "2021-12-01", 4, 1),
        (4, "Di", "2021-07-01", 2, 1),
        (5, "Ed", "2021-07-01", 1, 99),
        (6, "Flo", "2021-07-01", 99, 99),
        (7, "Gus", "2020-07-01", 1, 1),
        (8, "Hal", "20210701", 2, 1),
        (9, "Ida", "2023-07-01", 1, 1),
    ],
    FEED: [
        (1, 1, MARCH, "20", "Jo", "2021-02-01", "1", "1"),
        (1, 1, MARCH, "20", "Jo", "2021-02-01", "1", "1"),
        (2, 1, MARCH, "21", " ", "2021-02-01", "1", "1"),
        (3, 1, MARCH, "1", "Ana", "2021-01-05", "1", "1"),
        (4, 2, APRIL, "21", "Kim", "2021-02-01", "1", "1"),
        (5, 2, APRIL, "020", "Jo", "2021-02-01", "1", "1"),
        (6, 2, APRIL, "22", "Lu", "2021-06-30", "2", "2"),
        (7, 2, APRIL, "23", "Mo", "20210201", "2", "2"),
    ],
    EXPORTS[HIRES]: [
        (1, "a.csv", "id,name,datetime,department_id,job_id"),
        (2, "a.csv", "001,Ana,2021-01-05,+1,1"),
        (3, "a.csv", "1,ana,2021-01-05,1,1"),
        (4, "b.csv", "30,Ned,2021-01-05,1,1"),
        (5, "b.csv", "30,Ned,2021-01-05,1,1"),
        (6, "b.csv", "5,Ed,2021-07-01,1,99"),
    ],
    REJECT_LOG: [
        (1, _entry(5, ["040"], "first")),
        (2, _entry(3, {"id": 40}, "second")),
        (3, _entry(4, ["1"], "stored since")),
        (4, _entry(4, ["41"], "other table", JOBS.name)),
        (5, _entry(4, ["42"], "cut off")[:-3]),
    ],
}

EXPECTED = {
    "hiring_totals": [
        ("pair", "Archives", "Clerk", 1, 0, 0, 1, 2),
        ("pair", "Archives", "Guide", 0, 1, 0, 0, 1),
        ("pair", "Grounds", "Clerk", 0, 0, 1, 0, 1),
        ("department", "Archives", None, 1, 1, 0, 1, 3),
        ("department", "Grounds", None, 0, 0, 1, 0, 1),
        ("job", None, "Clerk", 1, 0, 1, 1, 3),
        ("job", None, "Guide", 0, 1, 0, 0, 1),
        ("all", None, None, 1, 1, 1, 1, 4),
    ],
    "above_average_by_year": [
        (2020, 1, "Archives", 1, 0.25, 1),
        (2021, 1, "Archives", 3, 1.25, 2),
        (2023, 1, "Archives", 1, 0.25, 1),
    ],
    "late_hires_by_quarter": [(2021, 1, 2, 1, APRIL), (2021, 2, 1, 0, APRIL)],
    "feed_batch_counters": [(1, 1, 1, 1, 2, 1), (2, 3, 0, 1, 1, 0)],
    "reconcile_csv_with_store": [("a.csv", 1, 0, 1, 1), ("b.csv", 1, 2, 0, 0)],
    "report_coverage": [
        (1, 0, 2, 0, 1, 2),
        (2, 1, 0, 0, 0, 1),
        (4, 0, 0, 0, 0, 1),
        (99, 0, 0, 1, 0, 0),
    ],
    "unresolved_rejects": [
        (40, 2, datetime(2021, 1, 3), datetime(2021, 1, 5), "second")
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("example"), DATA)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    assert row_multiset(all_queries()[name](spark, example_dir)) == Counter(
        EXPECTED[name]
    )
