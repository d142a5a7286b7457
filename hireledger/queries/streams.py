"""Queries that run the streaming jobs over recorded input.

The full input is replayed in chunks, and the stream is stopped and restarted from its
checkpoint between chunks. Each result is read from the store once the stream has caught up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.frames import union_tables, sum_columns
from hireledger.operators.validation import ID_EXISTS
from hireledger.plans.reports import REPORT_YEAR, hire_details
from hireledger.schemas import (
    CATALOGS,
    DEPARTMENTS,
    DUPLICATE,
    HIRES,
    INVALID,
    JOBS,
    STORED,
    Table,
)
from hireledger.session import create_scratch_folder
from hireledger.sources.dataset import REQUESTS, Dataset
from hireledger.storage.store import Store
from hireledger.streaming import holding, live_reports
from hireledger.streaming.ingest import (
    LOADED_FILES,
    monitor_reject_rate,
    stream_feed,
    stream_hire_files,
    stream_requests,
)
from hireledger.streaming.replay import (
    CrashInjector,
    cut,
    export_number,
    replay,
    replay_files,
)
from hireledger.streaming.runner import StreamSink


def _create_sink(
    data: Dataset, crash_injector: CrashInjector | None = None
) -> StreamSink:
    checkpoint_dir = create_scratch_folder(data.spark, "progress")
    return StreamSink(data.working_copy(), checkpoint_dir, after_commit=crash_injector)


def _run_feed_stream(data: Dataset, *reports: live_reports.LiveReport) -> Store:
    sink = _create_sink(data)
    replay(cut(data.feed, F.col("seq")), lambda feed: stream_feed(feed, sink, reports))
    return sink.store


def _run_live_report(data: Dataset, report: live_reports.LiveReport) -> DataFrame:
    return report.read(_run_feed_stream(data, report))


def _run_request_stream(data: Dataset, *target_tables: Table) -> Store:
    sink = _create_sink(data)
    chunks = cut(data.read(REQUESTS), F.col("request_id"))
    replay(chunks, lambda requests: stream_requests(requests, sink, target_tables))
    return sink.store


def _read_inserted_rows(store: Store, table: Table, lineage_column: str) -> DataFrame:
    return store.read(table, lineage_column).filter(f"{lineage_column} IS NOT NULL")


def stream_ingest_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream and return the inserted hires."""
    return _read_inserted_rows(_run_feed_stream(Dataset(spark, data_dir)), HIRES, "seq")


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the feed stream after a batch commits, restart it, and return each record's outcome."""
    data = Dataset(spark, data_dir)
    chunks = cut(data.feed, F.col("seq"))
    crash_injector = CrashInjector(batch_id=len(chunks) // 2)
    sink = _create_sink(data, crash_injector)
    replay(chunks, lambda feed: crash_injector.run(lambda: stream_feed(feed, sink)))

    stored = _read_inserted_rows(sink.store, HIRES, "seq").selectExpr(
        "seq", f"'{STORED}' AS outcome"
    )
    outcome = f"IF(reason = '{ID_EXISTS}', '{DUPLICATE}', '{INVALID}') AS outcome"
    return stored.unionByName(sink.store.rejects("seq").selectExpr("seq", outcome))


def stream_hires_by_quarter(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the quarterly report, updated incrementally from the feed stream."""
    return _run_live_report(Dataset(spark, data_dir), live_reports.HiresByQuarter(year))


def stream_departments_above_average(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments with above-average hiring, updated incrementally from the feed stream."""
    return _run_live_report(
        Dataset(spark, data_dir), live_reports.DepartmentsAboveAverage(year)
    )


def stream_daily_hires(
    spark: SparkSession, data_dir: str, late_days: int = 30
) -> DataFrame:
    """Count streamed hires by hire date, with late-arriving records counted separately."""
    return _run_live_report(
        Dataset(spark, data_dir), live_reports.DailyHires(late_days)
    )


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid record rate per arrival hour, updated incrementally from the feed stream."""
    data = Dataset(spark, data_dir)
    sink = _create_sink(data)
    replay(cut(data.feed, F.col("seq")), lambda feed: monitor_reject_rate(feed, sink))
    return live_reports.RejectRate().read(sink.store)


def stream_ingest_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process department and job requests as a stream and return the inserted rows."""
    store = _run_request_stream(Dataset(spark, data_dir), *CATALOGS)
    return union_tables(
        {
            catalog: _read_inserted_rows(store, catalog, "request_id")
            for catalog in CATALOGS
        }
    )


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests as one stream and return inserted hires with department and job names."""
    store = _run_request_stream(Dataset(spark, data_dir))
    hires = _read_inserted_rows(store, HIRES, "request_id")
    return hire_details(hires, store.read(DEPARTMENTS), store.read(JOBS))


def stream_load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export's files into a watched folder and return the load counts per file."""
    data = Dataset(spark, data_dir)
    sink = _create_sink(data)
    file_names = replay_files(
        data.export(HIRES), lambda landing_dir: stream_hire_files(landing_dir, sink)
    )
    count_columns = LOADED_FILES.columns[1:]
    part_counts = sink.store.read(LOADED_FILES).select(
        export_number("file_name"), *count_columns
    )
    return (
        part_counts.join(file_names, "export")
        .groupBy("file_name")
        .agg(*sum_columns(count_columns))
    )


def stream_held_hires(
    spark: SparkSession, data_dir: str, hold_hours: int = 24
) -> DataFrame:
    """Classify hires whose department was not initially stored as ready, released or expired."""
    data = Dataset(spark, data_dir)
    sink = _create_sink(data)
    chunks = cut(data.read(REQUESTS), F.unix_micros("received_at"))
    replay(
        chunks, lambda requests: holding.stream_held_hires(requests, sink, hold_hours)
    )
    holding.expire_held_hires(sink.store)
    resolved_hires = sink.store.read(holding.CLEARED).unionByName(
        sink.store.read(holding.QUARANTINE)
    )
    return resolved_hires.select(
        "request_id", "record_index", "department_id", "status", "released_at"
    )
