"""Tests for repair proposals, using deliberately corrupted synthetic records."""

import json

import pytest

from hireledger import DEPARTMENTS, HIRES, JOBS
from hireledger.plans.repairs import propose_repairs, find_rejected_records
from hireledger.queries.models import repair_rejected_records
from hireledger.sources.dataset import EXPORTS, FEED, REJECT_LOG
from tests import plain
from tests.helpers import make_df, rows
from tests.hostile import HIGHEST, START

STORED_HIRES = [(1, "Ana Lind", "2021-01-01T08:00:00Z", 4, 9)]


@pytest.fixture
def propose(spark):
    def run(lines=(), feed=(), log=()) -> dict[tuple, dict]:
        catalogs = make_df(spark, DEPARTMENTS, [(4, "x")]), make_df(
            spark, JOBS, [(8, "x"), (9, "y")]
        )
        rejected_df = find_rejected_records(
            make_df(
                spark,
                EXPORTS[HIRES],
                [(i, "a.csv", line) for i, line in enumerate(lines)],
            ),
            make_df(
                spark,
                FEED,
                [(seq, 0, START, *fields) for seq, fields in enumerate(feed)] * 2,
            ),
            make_df(spark, REJECT_LOG, list(enumerate(log))),
            *catalogs,
        )
        proposals = propose_repairs(
            rejected_df, *catalogs, make_df(spark, HIRES, STORED_HIRES)
        ).collect()
        proposals_by_key = {
            (row.source, row.position): row.asDict() for row in proposals
        }
        assert len(proposals_by_key) == len(proposals)
        return proposals_by_key

    return run


def _fields(proposal: dict) -> list[str]:
    return [proposal[name] for name in HIRES.columns]


def test_corrupted_lines_are_restored_exactly(propose):
    original = ["50", "Ek, Bo", "2021-03-04T00:00:00Z", "4", "9"]
    datetimes = [
        " 2021-03-04T00:00:00Z ",
        "2021-03-04T00:00:00z",
        "2021-03-04T00:00:00 UTC",
    ]
    datetimes += ["2021-3-4T00:00:00Z", "2021-03-03T24:00:00Z", "1614816000"]
    lines = [f'50,"Ek, Bo",{text},4,9' for text in datetimes]
    lines += [
        ";".join(original),
        ",".join(original),
        '#50,"Ek, Bo",2021-03-04T00:00:00Z,4.0,9_',
    ]
    lines += ['50,"Ek, Bo",2021-03-04T00:00:00Z,,9']
    proposals = propose(lines)
    assert [_fields(proposals["csv", i]) for i in range(len(lines))] == [
        original
    ] * len(lines)
    first_reason, *other_reasons = (
        proposals["csv", i]["remaining_reason"] for i in range(len(lines))
    )
    assert first_reason is None and set(other_reasons) == {"id already exists"}


def test_ambiguous_day_month_order_is_inferred_from_source_format(propose):
    expected = {
        "25/03/2021": "2021-03-25",
        "04/03/2021": "2021-03-04",
        "03/25/2021 10:00": "2021-03-25 10:00",
        "3/4/2021 10:00": "2021-03-04 10:00",
        "2021-25-03": "2021-03-25",
        "2021-208": "2021-07-27",
    }
    proposals = propose(feed=[("50", "Bo", text, "4", "9") for text in expected])
    assert [proposals["feed", i]["datetime"] for i in range(len(expected))] == list(
        expected.values()
    )


def test_proposal_reports_applied_fixes_and_remaining_error(propose):
    record = ["x50", "Bo", "2021-3-4", "77", "9"]
    entry = {
        "timestamp": "2021-01-01",
        "table": HIRES.name,
        "record": record,
        "reason": "old",
    }
    [proposal] = propose(log=[json.dumps(entry)]).values()
    assert json.loads(proposal["original"]) == record
    assert proposal["reason"] == "id value is not a valid integer: 'x50'"
    assert proposal["fixes"] == "datetime: missing zeros; id: stray characters"
    assert proposal["remaining_reason"] == "department_id 77 does not exist"


def test_missing_fields_are_filled_only_from_matching_hire(propose):
    proposals = propose(["1,ANA LIND,,4,", "1,Someone Else,,4,"])
    assert list(proposals) == [("csv", 0)]
    assert _fields(proposals["csv", 0]) == [
        "1",
        "ANA LIND",
        "2021-01-01T08:00:00Z",
        "4",
        "9",
    ]
    assert proposals["csv", 0]["remaining_reason"] == "id already exists"


def test_no_proposals_for_unrepairable_or_valid_records(propose):
    unrepairable = [
        "",
        "50,Bo,unknown,4,9",
        "18.5,Bo,2021-03-04,4,9",
        "5 0,Bo,2021-02-30,4,9",
    ]
    job_without_hires, missing_job, valid = (
        f"50,Bo,2021-03-04,{ids}" for ids in (",8", ",", "4,9")
    )
    assert propose([*unrepairable, job_without_hires, missing_job, valid]) == {}


def test_proposals_marked_complete_pass_validation(spark, data_dir):
    departments, jobs, hires = (
        plain.read_ids(data_dir, t.name) for t in (DEPARTMENTS, JOBS, HIRES)
    )
    proposals = rows(repair_rejected_records(spark, data_dir))
    unusable_ids = {None, *hires}
    assert len({row[:2] for row in proposals}) == len(proposals)
    for (
        *_,
        id_,
        name,
        datetime_text,
        department,
        job,
        fixes,
        remaining_reason,
    ) in sorted(proposals):
        is_new_hire = plain.integer(id_) not in unusable_ids and not plain.is_blank(
            name
        )
        has_valid_refs = (
            plain.integer(department) in departments and plain.integer(job) in jobs
        )
        assert fixes and (remaining_reason is None) == (
            is_new_hire and has_valid_refs and plain.is_iso(datetime_text)
        )
        if remaining_reason is None:
            unusable_ids.add(plain.integer(id_))


def test_id_conflict_resolves_to_first_complete_proposal(propose):
    max_id = str(HIGHEST)
    lines = [f"#{max_id},Bo,2021-03-04,{department},9" for department in (77, 4, 4)]
    proposals = propose(
        [*lines, f"#{HIGHEST + 1},Bo,2021-03-04,4,9"], [lines[1].split(",")]
    )
    assert {
        key: (row["id"], row["remaining_reason"]) for key, row in proposals.items()
    } == {
        ("csv", 0): (max_id, "department_id 77 does not exist"),
        ("csv", 1): (max_id, None),
        ("csv", 2): (max_id, "id already exists"),
        ("feed", 0): (max_id, "id already exists"),
    }
