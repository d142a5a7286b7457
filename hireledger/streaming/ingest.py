"""Streaming ingestion of the feed, JSON requests and CSV files.

Ids must stay unique indefinitely, so these streams use the store as state and need no watermark.
Each batch reads only the stored ids within its own id ranges; small batches don't shuffle them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireledger.jobs.deliveries import Delivery
from hireledger.jobs.ingest import ingest_feed, ingest_hire_export, ingest_requests
from hireledger.operators.validation import check_hires
from hireledger.schemas import DEPARTMENTS, DUPLICATE, INVALID, JOBS, STORED, Table
from hireledger.session import repartition_small_scan, materialize
from hireledger.sources.text_files import (
    parse_csv_records,
    read_physical_lines,
    strip_byte_order_marks,
)
from hireledger.storage.store import Load
from hireledger.streaming.live_reports import LiveReport, RejectRate
from hireledger.streaming.runner import StreamSink, create_stream_reader

MONITOR_RECEIPTS = Table("monitor_receipts", "seq bigint")
LOADED_FILES = Table(
    "loaded_files",
    "file_name string, inserted bigint, duplicate bigint, invalid bigint",
)


def stream_feed(
    feed: DataFrame, sink: StreamSink, reports: Sequence[LiveReport] = ()
) -> StreamingQuery:
    """Ingest a stream of feed rows and update ``reports`` with every batch."""
    with sink.store.load() as load:
        for report in reports:
            report.open(load)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        result = ingest_feed(load, batch_df)
        for report in reports:
            report.update(load, result.verdicts)

    return sink.start(feed, process_batch)


def monitor_reject_rate(feed: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Update ``RejectRate`` without ingesting: the hires table and reject log are not accessed.

    If the store also ingests the feed, pass the report to ``stream_feed`` instead.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        validated_df = check_hires(
            batch_df, load.read(DEPARTMENTS), load.read(JOBS)
        ).selectExpr(
            "seq", "received_at", f"IF(reason IS NULL, NULL, '{INVALID}') AS outcome"
        )
        new_records_df = materialize(
            Delivery.of(batch_df).unseen(validated_df, load, MONITOR_RECEIPTS)
        )
        load.append(MONITOR_RECEIPTS, new_records_df.select("seq"))
        RejectRate().update(load, new_records_df)

    return sink.start(feed, process_batch)


def stream_requests(
    requests: DataFrame, sink: StreamSink, include_tables: Sequence[Table] = ()
) -> StreamingQuery:
    """Ingest a stream of JSON batch requests, routing each to its target table."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        ingest_requests(
            load, repartition_small_scan(batch_df, "request_id"), include_tables
        )

    return sink.start(requests, process_batch)


def stream_hire_files(
    landing_dir: str, sink: StreamSink, batch_bytes: int | None = None
) -> StreamingQuery:
    """Load each headerless hires CSV file that arrives under ``landing_dir`` exactly once.

    Files must be added atomically, by a move or rename. Files within a batch are applied in path
    order, and each file's counts are appended to ``LOADED_FILES``. See ``create_stream_reader``
    for ``batch_bytes``.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        records_df = strip_byte_order_marks(parse_csv_records(batch_df))
        lines_df = records_df.selectExpr("record_no AS line_no", "file_name", "line")
        result = ingest_hire_export(load, lines_df, ["file_name", "line_no"])
        file_counts_df = result.verdicts.groupBy("file_name").agg(
            F.expr(f"count_if(outcome = '{STORED}') AS inserted"),
            F.expr(f"count_if(outcome = '{DUPLICATE}') AS duplicate"),
            F.expr(f"count_if(outcome = '{INVALID}') AS invalid"),
        )
        load.append(LOADED_FILES, file_counts_df)

    return sink.start(
        read_physical_lines(
            create_stream_reader(sink.store.spark, batch_bytes), landing_dir
        ),
        process_batch,
    )
