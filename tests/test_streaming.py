"""Streaming tests for crashes, restarts and arbitrary batching. All records are synthetic."""

import os
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hireledger import DEPARTMENTS, HIRES
from hireledger.jobs.ingest import ingest_feed
from hireledger.queries import streams_sql
from hireledger.sources.dataset import FEED, REQUESTS, Dataset
from hireledger.storage.store import Load
from hireledger.streaming import holding, live_reports
from hireledger.streaming.ingest import (
    LOADED_FILES,
    monitor_reject_rate,
    stream_feed,
    stream_hire_files,
)
from hireledger.streaming.replay import CrashInjector, cut, replay
from hireledger.streaming.runner import StreamSink
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_ids,
    read_log_lines,
    request,
    rows,
    run_sql,
)
from tests.hostile import HIGHEST, LOWEST, START


class FileStreamHarness:
    """A streaming Parquet source backed by a directory that tests append rows to."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._table = table
        self.stream = spark.readStream.schema(table.schema).parquet(self._folder)

    def deliver(self, *records: tuple) -> None:
        make_df(self._spark, self._table, records).coalesce(1).write.parquet(
            self._folder, "append"
        )


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path / "feed", FEED)


@pytest.fixture
def sink(stocked, tmp_path) -> StreamSink:
    return StreamSink(stocked, str(tmp_path / "progress"))


def _make_feed_record(seq: int, id_: str, department: str = "1") -> tuple:
    return seq, 0, START, id_, "Bo Ek", "2021-05-01", department, "1"


def test_crash_after_commit_creates_no_duplicates(feed, stocked, tmp_path):
    injector = CrashInjector(batch_id=0)
    report = live_reports.HiresByQuarter()
    sink = StreamSink(stocked, str(tmp_path / "progress"), after_commit=injector)
    feed.deliver(_make_feed_record(1, "2"), _make_feed_record(2, "x"))
    injector.run(lambda: stream_feed(feed.stream, sink, [report])).awaitTermination()
    assert (
        injector.crashed
        and read_ids(stocked, HIRES) == [1, 2]
        and len(read_log_lines(stocked)) == 1
    )
    assert rows(report.read(stocked)) == [("Archives", "Clerk", 1, 1, 0, 0)]
    assert next(stocked.history()).counts[HIRES.name] == dict(
        inserted=1, invalid=1, duplicate=0
    )


def test_crash_before_commit_loses_no_data(feed, sink):
    class FailingReport(live_reports.DailyHires):
        def update(self, load, verdicts):
            raise ConnectionError("lost after the hires and the log were written")

    feed.deliver(_make_feed_record(1, "2"), _make_feed_record(2, "x"))
    with pytest.raises(StreamingQueryException, match="lost after"):
        CrashInjector(batch_id=0).run(
            lambda: stream_feed(feed.stream, sink, [FailingReport()])
        )
    assert read_ids(sink.store, HIRES) == [1] and read_log_lines(sink.store) == []
    stream_feed(feed.stream, sink).awaitTermination()
    assert (
        read_ids(sink.store, HIRES) == [1, 2] and len(read_log_lines(sink.store)) == 1
    )


def test_feed_records_are_ingested_exactly_once_after_checkpoint_loss(
    feed, stocked, tmp_path
):
    for seq, checkpoint in ((1, "lost"), (2, "new")):
        feed.deliver(_make_feed_record(seq, f"1{seq}"))
        stream_feed(
            feed.stream, StreamSink(stocked, str(tmp_path / checkpoint))
        ).awaitTermination()
    assert read_ids(stocked, HIRES) == [1, 11, 12] and read_log_lines(stocked) == []


def test_running_stream_updates_departments_above_average(
    spark, feed, stocked, tmp_path
):
    with stocked.load() as load:
        load.append(DEPARTMENTS, make_df(spark, DEPARTMENTS, [(2, "Grounds")]))
    report = live_reports.DepartmentsAboveAverage()
    sink = StreamSink(stocked, str(tmp_path / "progress"), interval="100 milliseconds")
    query = stream_feed(feed.stream, sink, [report])
    try:
        results = [rows(report.read(stocked))]
        for seq in (2, 3):
            feed.deliver(_make_feed_record(seq, str(seq), department="2"))
            query.processAllAvailable()
            results.append(rows(report.read(stocked)))
    finally:
        query.stop()
    assert results == [[(1, "Archives", 1)], [], [(2, "Grounds", 2)]]


def test_live_report_reflects_external_loads_renames_and_restores(spark, feed, sink):
    report = live_reports.HiresByQuarter()
    seqs = count(10)

    def write_and_refresh(write_fn, table, *records: tuple) -> list[tuple]:
        with sink.store.load() as load:
            write_fn(load, table, make_df(spark, table, records))
        feed.deliver(_make_feed_record(seq := next(seqs), str(seq)))
        stream_feed(feed.stream, sink, [report]).awaitTermination()
        return rows(report.read(sink.store))

    assert write_and_refresh(Load.append, HIRES) == [("Archives", "Clerk", 1, 1, 0, 0)]
    q4_hire = 2, "Cy", "2021-10-01", 1, 1
    assert write_and_refresh(Load.append, HIRES, q4_hire) == [
        ("Archives", "Clerk", 1, 2, 0, 1)
    ]
    assert write_and_refresh(Load.replace, DEPARTMENTS, (1, "Records")) == [
        ("Records", "Clerk", 1, 3, 0, 1)
    ]
    assert write_and_refresh(Load.replace, HIRES, q4_hire) == [
        ("Records", "Clerk", 0, 1, 0, 1)
    ]


def test_batch_is_revalidated_after_commit_conflict(spark, feed, sink):
    conflicting_rows = [(2, "First", "2021-01-05", 1, 1)]

    def process_batch(load, batch_df):
        ingest_feed(load, batch_df)
        if conflicting_rows:
            with sink.store.load() as concurrent_load:
                concurrent_load.append(
                    HIRES, make_df(spark, HIRES, [conflicting_rows.pop()])
                )

    feed.deliver(_make_feed_record(1, "2"), _make_feed_record(2, "3"))
    sink.start(feed.stream, process_batch).awaitTermination()
    assert read_ids(sink.store, HIRES) == [1, 2, 3]
    assert rows(sink.store.rejects("seq").select("seq", "reason")) == [
        (1, "id already exists")
    ]


@pytest.mark.parametrize("hot", [LOWEST, HIGHEST])
def test_input_is_split_in_order_when_skewed_to_min_or_max_key(spark, hot):
    seqs = sorted([LOWEST, 0, HIGHEST, *[hot] * 50])
    splits = cut(make_df(spark, "seq bigint", [(seq,) for seq in seqs]), F.col("seq"))
    assert len(splits) > 1
    assert [seq for split_df in splits for (seq,) in sorted(rows(split_df))] == seqs


# Duplicates of one record make up a third of this feed and stay in the same batch, so two split
# boundaries coincide and five deliveries produce only four batches.
@pytest.mark.parametrize(("deliveries", "batches"), [(1, 1), (5, 4)])
def test_reports_are_independent_of_batch_boundaries(
    spark, hostile_dir, tmp_path, deliveries, batches
):
    reference_sql = {
        live_reports.HiresByQuarter(): streams_sql.STREAM_HIRES_BY_QUARTER,
        live_reports.DepartmentsAboveAverage(): streams_sql.STREAM_DEPARTMENTS_ABOVE_AVERAGE,
        live_reports.DailyHires(): streams_sql.STREAM_DAILY_HIRES,
    }
    dataset = Dataset(spark, hostile_dir)
    sink = StreamSink(dataset.working_copy(), str(tmp_path))
    splits = cut(dataset.feed, F.col("seq"), deliveries)
    replay(splits, lambda feed_df: stream_feed(feed_df, sink, [*reference_sql]))
    for report, sql in reference_sql.items():
        assert_same_rows(report.read(sink.store).toArrow(), run_sql(hostile_dir, sql))
    assert (
        sum(HIRES.name in commit.counts for commit in sink.store.history()) == batches
    )


@pytest.mark.parametrize(
    "start",
    [monitor_reject_rate, partial(stream_feed, reports=[live_reports.RejectRate()])],
    ids=["alone", "with ingest"],
)
def test_reject_rate_handles_out_of_order_and_duplicate_rows(
    spark, hostile_dir, tmp_path, start
):
    dataset = Dataset(spark, hostile_dir)
    report = live_reports.RejectRate()
    sink = StreamSink(dataset.working_copy(), str(tmp_path))
    randomized_df = dataset.feed.withColumn(
        "luck", F.xxhash64(F.monotonically_increasing_id())
    )
    replay(
        cut(randomized_df, F.col("luck")),
        lambda feed_df: start(feed_df.drop("luck"), sink),
    )
    expected = run_sql(hostile_dir, streams_sql.STREAM_REJECT_RATE)
    assert_same_rows(report.read(sink.store).toArrow(), expected)


def test_each_input_file_is_loaded_once_regardless_of_age(sink, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "b.csv").write_text(
        '2,"Bo\nEk",2021-01-05,1,1\n\n1,Known,2021-01-05,1,1\n'
    )
    stream_hire_files(str(landing_dir), sink).awaitTermination()
    (landing_dir / "a.csv").write_text("2,Later,2021-01-05,1,1\n3,Cy,2021-01-05,1,1\n")
    os.utime(landing_dir / "a.csv", (10**9, 10**9))
    for _ in range(2):
        stream_hire_files(str(landing_dir), sink).awaitTermination()

    loaded = sorted(
        (path[-5:], *counts) for path, *counts in rows(sink.store.read(LOADED_FILES))
    )
    assert loaded == [("a.csv", 1, 1, 0), ("b.csv", 1, 1, 1)]
    assert (
        read_ids(sink.store, HIRES) == [1, 2, 3]
        and len(read_log_lines(sink.store)) == 3
    )


def test_held_hires_persist_across_restarts_until_expiry(spark, sink, tmp_path):
    source = FileStreamHarness(spark, tmp_path / "requests", REQUESTS)
    noon = datetime(2021, 1, 1, 12)
    day = timedelta(days=1)

    def make_hires_request(
        request_id: int, received_at: datetime, *department_ids: int
    ) -> tuple:
        return request(
            request_id,
            HIRES,
            *((9, "Bo", "x", id_, 1) for id_ in department_ids),
            at=received_at,
        )

    def process(*requests: tuple) -> list[list]:
        source.deliver(*requests)
        holding.stream_held_hires(source.stream, sink).awaitTermination()
        return read_state()

    def read_state() -> list[list]:
        dfs = (
            sink.store.read(t)
            for t in (holding.HELD, holding.CLEARED, holding.QUARANTINE)
        )
        return [
            sorted(id_ for (id_,) in rows(df.select("department_id"))) for df in dfs
        ]

    assert process(
        make_hires_request(1, noon, 1, 2, 3), make_hires_request(2, noon + day, 4)
    ) == [[2, 3, 4], [], []]
    assert process(request(3, DEPARTMENTS, (2, "Just in time"), at=noon + day)) == [
        [3, 4],
        [2],
        [],
    ]
    after_expiry = noon + day + timedelta(microseconds=1)
    late_request = request(5, DEPARTMENTS, (3, "Too late"), at=after_expiry)
    assert process(make_hires_request(4, after_expiry, 3), late_request) == [
        [4],
        [2, 3],
        [3],
    ]
    holding.expire_held_hires(sink.store)
    assert read_state() == [[], [2, 3], [3, 4]]
    cleared_df = sink.store.read(holding.CLEARED).select("status", "released_at")
    assert dict(rows(cleared_df)) == {"released": noon + day, "ready": None}


def test_backlog_is_processed_oldest_first_in_bounded_batches(stocked, tmp_path):
    (tmp_path / "drop").mkdir()
    for age, name in enumerate(["newer", "older"]):
        file = tmp_path / "drop" / f"{name}.csv"
        file.write_text(f"2,{name},2021-01-05,1,1\n{age + 3},Cy,2021-01-05,1,1\n")
        os.utime(file, (0, 10**9 - age))
    batch_ids = []
    sink = StreamSink(
        stocked, str(tmp_path / "progress"), after_commit=batch_ids.append
    )
    stream_hire_files(str(tmp_path / "drop"), sink, batch_bytes=10).awaitTermination()
    assert batch_ids == [0, 1] and read_ids(stocked, HIRES) == [1, 2, 3, 4]
    assert rows(stocked.read(HIRES).filter("id = 2").select("name")) == [("older",)]
