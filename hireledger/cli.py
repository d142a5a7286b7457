"""The command line: one subcommand per job."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hireledger.jobs import ingest, migration, publishing, recovery
from hireledger.jobs.answers import RESPONSES_WITH_ERRORS
from hireledger.plans import reports
from hireledger.queries import all_queries
from hireledger.schemas import DEPARTMENTS, HIRES, JOBS, STORED_TABLES, Table, get_table
from hireledger.session import build_session
from hireledger.sources.dataset import FEED, REQUESTS
from hireledger.sources.exports import read_csv
from hireledger.sources.reject_log import read_log
from hireledger.storage import snapshots
from hireledger.storage.commits import ConcurrentChangeError
from hireledger.storage.store import Applied, Store
from hireledger.streaming import holding, live_reports
from hireledger.streaming.ingest import (
    LOADED_FILES,
    stream_feed,
    stream_hire_files,
    stream_requests,
)
from hireledger.streaming.runner import StreamSink, create_stream_reader

Arguments = argparse.Namespace

_LIVE_REPORTS = {
    "hires-by-quarter": live_reports.HiresByQuarter,
    "departments-above-average": live_reports.DepartmentsAboveAverage,
    "daily-hires": lambda year: live_reports.DailyHires(),
    "reject-rate": lambda year: live_reports.RejectRate(),
}


def _store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.tables, args.logs)


def _open_existing_store(spark: SparkSession, args: Arguments) -> Store:
    """For commands that only make sense on stored data: a mistyped folder must not look empty."""
    return Store(spark, args.tables, create=False)


def _read_input(
    reader: DataFrameReader | DataStreamReader, args: Arguments, shape: Table
) -> DataFrame:
    """Feed rows or requests. A damaged JSON row stops the job, as it has no place in the order."""
    return reader.load(args.path, args.format, shape.schema, mode="FAILFAST")


def _counts(applied: Applied) -> dict:
    return {"inserted": applied.inserted, "rejected": applied.rejected}


def _migrate(spark: SparkSession, args: Arguments) -> dict:
    """Load the three historical CSV exports."""
    counts = migration.migrate(
        spark,
        args.data,
        args.tables,
        args.logs,
        args.run_id,
        args.through_line,
        args.commit_lines,
    )
    return {name: asdict(lines) for name, lines in counts.items()}


def _load_csv(spark: SparkSession, args: Arguments) -> dict:
    """Merge a CSV export into a catalog, or append one to the hires."""
    table = get_table(args.table)
    with _store(spark, args).load() as load:
        if table is HIRES:
            return _counts(ingest.ingest_hire_export(load, read_csv(spark, args.path)))
        return asdict(migration.merge_catalog(load, table, read_csv(spark, args.path)))


def _ingest(spark: SparkSession, args: Arguments) -> dict:
    """Apply a batch of JSON requests or of feed records."""
    store = _store(spark, args)
    if args.kind == "requests":
        requests = _read_input(spark.read, args, REQUESTS)
        return asdict(ingest.process_requests(store, requests, args.answers))
    with store.load() as load:
        return _counts(ingest.ingest_feed(load, _read_input(spark.read, args, FEED)))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest the files that arrive in a folder."""
    sink = StreamSink(_store(spark, args), args.checkpoint, args.interval)
    reader = create_stream_reader(spark, args.batch_bytes)
    if args.kind == "csv":
        query = stream_hire_files(args.path, sink, args.batch_bytes)
    elif args.kind == "feed":
        feed = _read_input(reader, args, FEED)
        query = stream_feed(
            feed, sink, [_LIVE_REPORTS[name](args.year) for name in args.keep]
        )
    else:
        start = (
            holding.stream_held_hires if args.kind == "held-hires" else stream_requests
        )
        query = start(_read_input(reader, args, REQUESTS), sink)
    query.awaitTermination()


def _backup(spark: SparkSession, args: Arguments) -> dict:
    """Write an Avro snapshot of one table."""
    store = _open_existing_store(spark, args)
    path = snapshots.backup_table(store, args.table, args.backups, args.narrow_ids)
    return {"table": args.table, "snapshot": path}


def _restore(spark: SparkSession, args: Arguments) -> dict:
    """Replace one table by a snapshot."""
    restored = snapshots.restore_table(
        _store(spark, args), args.table, args.backups, args.snapshot
    )
    return {"table": args.table, "restored": restored}


def _restore_all(spark: SparkSession, args: Arguments) -> dict:
    """Replace each table by its snapshot, unless that repeats an id."""
    outcomes = snapshots.restore_all(_store(spark, args), args.backups)
    return {name: asdict(outcome) for name, outcome in outcomes.items()}


def _recover(spark: SparkSession, args: Arguments) -> dict:
    """Restore all tables and replay the feed on top of them."""
    feed = _read_input(spark.read, args, FEED)
    result = recovery.recover(_store(spark, args), args.backups, feed)
    return {"restored": result.restored, **_counts(result.replayed)}


def _retry(spark: SparkSession, args: Arguments) -> dict:
    """Send the hires of a reject log through today's checks."""
    with _store(spark, args).load() as load:
        return _counts(recovery.retry_rejects(load, read_log(spark, args.path)))


def _publish(spark: SparkSession, args: Arguments) -> dict:
    """Lay the hires out by year for readers."""
    store = _open_existing_store(spark, args)
    published = publishing.publish_hires_by_year(store)
    return {
        "published": published,
        "folder": store.folders(publishing.HIRES_BY_YEAR)[0],
    }


def _compact(spark: SparkSession, args: Arguments) -> dict:
    """Merge the small folders that many loads have left."""
    tables = *STORED_TABLES, ingest.FEED_RECEIPTS, RESPONSES_WITH_ERRORS, LOADED_FILES
    with _open_existing_store(spark, args).load() as load:
        return {table.name: load.compact(table) for table in tables}


def _unused(spark: SparkSession, args: Arguments) -> dict:
    """List the folders that no table or log uses any more."""
    return {"unused": _open_existing_store(spark, args).unused_folders()}


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute one of the two main reports from the stored tables."""
    store = _open_existing_store(spark, args)
    tables = store.read(HIRES), store.read(DEPARTMENTS)
    if args.name == "hires-by-quarter":
        return reports.hires_by_quarter(
            *tables, store.read(JOBS), args.year, args.clock
        )
    return reports.departments_above_average(*tables, args.year, args.clock)


def _live(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a report that the feed stream keeps current."""
    return _LIVE_REPORTS[args.name](args.year).read(_open_existing_store(spark, args))


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of Parquet inputs."""
    return all_queries()[args.name](spark, args.data)


_OPTIONS = {
    "table": dict(help="departments, jobs or hired_employees"),
    "path": dict(help="input file or folder"),
    "--data": dict(required=True, help="folder of inputs"),
    "--tables": dict(required=True, help="folder of the stored tables"),
    "--logs": dict(help="folder of the reject log (default: inside --tables)"),
    "--backups": dict(required=True, help="folder of the snapshots"),
    "--format": dict(
        choices=("parquet", "json"), default="parquet", help="format of the input"
    ),
    "--year": dict(type=int, default=reports.REPORT_YEAR),
    "--output": dict(
        help="new Parquet folder for the result (default: print JSON lines)"
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hireledger")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *options: str, **choice: Sequence[str]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=run.__doc__
        )
        sub.set_defaults(run=run)
        for name, choices in choice.items():
            sub.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices)
            )
        for option in options:
            sub.add_argument(option, **_OPTIONS[option])
        return sub

    store = "--tables", "--logs"
    sub = command(_migrate, "--data", *store)
    sub.add_argument("--run-id", help="runs with the same id continue one another")
    sub.add_argument(
        "--through-line", type=int, help="stop after this line of the hires"
    )
    sub.add_argument(
        "--commit-lines",
        type=int,
        default=migration.LINES_PER_COMMIT,
        help="with --run-id, commit about this many lines at a time",
    )
    command(_load_csv, "table", "path", *store)
    sub = command(_ingest, "path", "--format", *store, kind=("requests", "feed"))
    sub.add_argument(
        "--answers", help="new folder for each request's status, counts and errors"
    )

    kinds = "requests", "feed", "csv", "held-hires"
    sub = command(_stream, "path", "--format", "--year", *store, kind=kinds)
    sub.add_argument(
        "--checkpoint", required=True, help="folder of the stream's progress"
    )
    sub.add_argument(
        "--interval", help='such as "1 minute" (default: catch up and end)'
    )
    sub.add_argument(
        "--batch-bytes", type=int, help="input per batch (default: all that is new)"
    )
    sub.add_argument(
        "--keep", nargs="+", choices=_LIVE_REPORTS, default=(), help="live reports"
    )

    sub = command(_backup, "table", "--backups", "--tables")
    sub.add_argument(
        "--narrow-ids", action="store_true", help="32-bit ids, for older readers"
    )
    source = command(_restore, "table", *store).add_mutually_exclusive_group(
        required=True
    )
    source.add_argument("--backups", help="use the current snapshot in this folder")
    source.add_argument("--snapshot", help="use this Avro file or folder")
    command(_restore_all, "--backups", *store)
    command(_recover, "path", "--format", "--backups", *store)
    command(_retry, "path", *store)
    command(_publish, "--tables")
    command(_compact, "--tables")
    command(_unused, "--tables")

    main_reports = "hires-by-quarter", "departments-above-average"
    sub = command(_report, "--year", "--output", "--tables", name=main_reports)
    sub.add_argument("--clock", choices=("utc", "local"), default="utc")
    command(_live, "--year", "--output", "--tables", name=list(_LIVE_REPORTS))
    command(_query, "--data", "--output", name=sorted(all_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result as JSON, and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        ConcurrentChangeError,
    ) as error:
        print(f"hireledger: {error}", file=sys.stderr)
        return 1
    if isinstance(result, dict):
        print(json.dumps(result))
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        for row in result.toLocalIterator():
            print(json.dumps(row.asDict(), ensure_ascii=False, default=str))
    return 0
