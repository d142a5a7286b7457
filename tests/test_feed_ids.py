"""Test detection of feed ids that are duplicated or already stored. All records are synthetic."""

from collections import Counter

import pytest

from hireledger import DEPARTMENTS, HIRES, JOBS
from hireledger.plans import feed_quality
from hireledger.sources.dataset import FEED
from tests.helpers import row_multiset, make_df, settings, shuffled
from tests.hostile import HIGHEST, LOWEST, START

DAY = "2021-01-05"
BROADCAST_CATALOGS_ONLY_CONF = {"spark.sql.autoBroadcastJoinThreshold": 1000}


@pytest.fixture
def catalogs(spark):
    return make_df(spark, DEPARTMENTS, [(1, "Archives")]), make_df(
        spark, JOBS, [(1, "Clerk")]
    )


def _make_feed_df(spark, records):
    """Build a feed from ``(seq, batch_id, id, name)`` tuples; other fields get valid constants."""
    feed_rows = [
        (seq, batch_id, START, id_, name, DAY, "1", "1")
        for seq, batch_id, id_, name in records
    ]
    return make_df(spark, FEED, feed_rows)


def _make_large_feed_df(spark, n_rows: int, id_expr: str):
    """Build a feed of ``n_rows`` valid records with long names that compress poorly."""
    seq_df = spark.range(n_rows, numPartitions=2).selectExpr("id + 1 AS seq")
    return seq_df.selectExpr(
        "seq",
        "seq DIV 100 AS batch_id",
        f"string({id_expr}) AS id",
        "sha2(string(seq), 512) AS name",
        f"'{DAY}' AS datetime",
        "'1' AS department_id",
        "'1' AS job_id",
    )


def test_payload_of_unique_ids_is_shuffled_once(spark, catalogs):
    feed_df = _make_large_feed_df(spark, 20_000, "seq % 19900")
    baseline_bytes = shuffled(spark, lambda: feed_df.repartition("seq"))["written"]
    with settings(spark, BROADCAST_CATALOGS_ONLY_CONF):
        shuffle_metrics = shuffled(
            spark, lambda: feed_quality.repeated_feed_ids(feed_df, *catalogs)
        )
    assert (
        max(shuffle_metrics["written"], shuffle_metrics["read"]) < 1.5 * baseline_bytes
    )


def test_only_distinct_valid_records_count_as_duplicate_ids(spark, catalogs):
    redelivered = [(1, 1, "1", "Ana")] * 3
    format_variants = [
        (2, 1, "2", "Bo"),
        (2, 1, "2", "Bo"),
        (3, 2, " +02", "Bo"),
        (4, 2, "2", "bo"),
    ]
    invalid_duplicates = [(5, 1, "3", "Cy"), (6, 1, "3", None), (7, 1, "3", "")]
    invalid_ids = [
        (8, 1, None, "Di"),
        (9, 1, None, "Di"),
        (10, 1, "x", "Di"),
        (11, 1, "x", "Di"),
    ]
    null_keys = [(None, 1, "4", "Ed"), (12, None, "4", "Ed")]
    feed_df = _make_feed_df(
        spark,
        redelivered + format_variants + invalid_duplicates + invalid_ids + null_keys,
    )
    expected = Counter([(2, 2, 3, 2, 2), (4, 12, 2, 1, 1)])
    assert row_multiset(feed_quality.repeated_feed_ids(feed_df, *catalogs)) == expected
    assert feed_quality.repeated_feed_ids(_make_feed_df(spark, []), *catalogs).isEmpty()


def test_rows_outside_overlapping_id_ranges_are_not_shuffled(spark, catalogs):
    stored_df = _make_large_feed_df(spark, 20_000, "seq").selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in HIRES.types.items()
        )
    )
    feed_df = _make_large_feed_df(spark, 20_000, "seq + 19900")

    def find_conflicts():
        return feed_quality.existing_id_conflicts(feed_df, *catalogs, stored_df)

    with settings(spark, BROADCAST_CATALOGS_ONLY_CONF):
        assert find_conflicts().count() == 100
        assert shuffled(spark, find_conflicts)["rows"] < 1000


def test_detects_conflicts_across_int64_range(spark, catalogs):
    ids = [
        LOWEST,
        0,
        HIGHEST,
        *(sign * 3**power for sign in (-1, 1) for power in range(40)),
    ]
    stored_df = make_df(spark, HIRES, [(id_, "Ana", DAY, 1, 1) for id_ in ids[:-5]])
    records = [
        (seq, 1, f" {id_:+_}", "Bo") for seq, id_ in enumerate(ids) if seq % 7 != 6
    ]
    expected = Counter((seq, ids[seq], "conflict", "name") for seq, *_ in records[:-5])
    conflicts_df = feed_quality.existing_id_conflicts(
        _make_feed_df(spark, records), *catalogs, stored_df
    )
    assert row_multiset(conflicts_df) == expected


def test_conflict_detection_handles_null_empty_and_duplicate_rows(spark, catalogs):
    id_name_pairs = [(1, "Ana"), (1, "ana"), (2, None), (3, ""), (None, "Di")]
    hires = [(id_, name, DAY, 1, 1) for id_, name in id_name_pairs]
    valid = [
        (1, 1, "1", "Ana"),
        (1, 1, "1", "Ana"),
        (2, 1, "02", "Bo"),
        (None, None, "3", "Cy"),
    ]
    invalid = [(3, 1, None, "Di"), (4, 1, "", "Di"), (5, 1, "3", ""), (6, 1, "2", None)]

    def find_conflicts(feed_records, stored_rows):
        feed_df = _make_feed_df(spark, feed_records)
        stored_df = make_df(spark, HIRES, stored_rows)
        return row_multiset(
            feed_quality.existing_id_conflicts(feed_df, *catalogs, stored_df)
        )

    assert find_conflicts(valid + invalid, hires) == Counter(
        [
            (1, 1, "resend", ""),
            (1, 1, "conflict", "name"),
            (2, 2, "resend", ""),
            (None, 3, "conflict", "name"),
        ]
    )
    assert not find_conflicts(valid, []) and not find_conflicts([], hires)
