"""Historical migration that loads three CSV exports into a store, catalogs first."""

from collections.abc import Mapping
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.functions.csv_text import csv_fields
from hireledger.jobs.ingest import ingest_hire_export
from hireledger.operators.admission import upsert
from hireledger.operators.frames import union_tables, sum_columns, union_all
from hireledger.operators.validation import validate_catalog
from hireledger.schemas import CATALOGS, HIRES, STORED_TABLES, Catalog, Table
from hireledger.session import run_concurrently
from hireledger.sources.exports import parse_export_records, read_export
from hireledger.storage.commits import ConcurrentChangeError
from hireledger.storage.store import Load, Store

LINES_PER_COMMIT = 1_000_000_000


@dataclass(frozen=True)
class LineCounts:
    """Counts of loaded and rejected lines for an export."""

    loaded: int = 0
    rejected: int = 0

    def __add__(self, other: "LineCounts") -> "LineCounts":
        return LineCounts(self.loaded + other.loaded, self.rejected + other.rejected)


def merge_catalog(load: Load, catalog: Catalog, lines: DataFrame) -> LineCounts:
    """Upsert an export into its catalog by id and write invalid lines to the reject log."""
    validated_df = validate_catalog(parse_export_records(lines, catalog), catalog)

    def upsert_catalog() -> int:
        merged_df = upsert(validated_df, load.read(catalog), catalog).drop("old_name")
        return load.replace(
            catalog, merged_df, lines=F.expr("coalesce(sum(line_count), 0)")
        )["lines"]

    def log_rejects() -> int:
        return load.log(
            catalog, validated_df.filter("reason IS NOT NULL"), csv_fields("line")
        )

    loaded, rejected = run_concurrently(
        load.spark, call, [upsert_catalog, log_rejects]
    ).values()
    load.report(catalog, loaded=loaded, rejected=rejected)
    return LineCounts(loaded, rejected)


def _checksum_lines(lines: DataFrame) -> int:
    """Compute a checksum of numbered lines. Checksums of disjoint ranges combine with XOR."""
    return lines.selectExpr("coalesce(bit_xor(xxhash64(line_no, line)), 0)").first()[0]


def _filter_line_range(
    lines: DataFrame, after_line: int | None, through_line: int | None
) -> DataFrame:
    if after_line is not None:
        lines = lines.filter(F.col("line_no") > after_line)
    return (
        lines
        if through_line is None
        else lines.filter(F.col("line_no") <= through_line)
    )


def _commit_boundaries(lines: DataFrame, lines_per_commit: int) -> list[int]:
    """Split ``lines`` into commit batches and return the last ``line_no`` of each."""
    line_count, last_line = lines.selectExpr("count(*)", "max(line_no)").first()
    num_batches = -(-line_count // lines_per_commit)
    if num_batches < 2:
        return [last_line] * num_batches
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return sorted(
        {*lines.select(F.percentile_approx("line_no", quantiles)).first()[0], last_line}
    )


def _load_export(load: Load, table: Table, lines: DataFrame) -> LineCounts:
    if isinstance(table, Catalog):
        return merge_catalog(load, table, lines)
    result = ingest_hire_export(load, lines)
    return LineCounts(result.inserted, result.rejected)


def _resume_export_load(
    store: Store,
    table: Table,
    lines: DataFrame,
    run_id: str,
    through_line: int | None,
    lines_per_commit: int,
) -> LineCounts:
    """Load the run's unprocessed lines in batches, checkpointing progress with each commit."""
    line_key, digest_key = (
        f"migration/{run_id}/{table.name}/{key}" for key in ("line", "digest")
    )
    progress = next(store.history()).progress
    committed_line = progress.get(line_key)
    counts = LineCounts()
    if (
        committed_line is not None
        and _checksum_lines(_filter_line_range(lines, None, committed_line))
        != progress[digest_key]
    ):
        raise ValueError(
            f"run {run_id} can't go on: up to line {committed_line}, the export of {table.name} is no longer"
            " what it loaded. Put the files back as they were, or start a new run."
        )
    for end_line in _commit_boundaries(
        _filter_line_range(lines, committed_line, through_line), lines_per_commit
    ):
        batch_df = _filter_line_range(lines, committed_line, end_line)
        with store.load() as load:
            if load.progress.get(line_key) != committed_line:
                raise ConcurrentChangeError(f"another job is continuing run {run_id}")
            counts += _load_export(load, table, batch_df)
            load.progress[digest_key] = load.progress.get(
                digest_key, 0
            ) ^ _checksum_lines(batch_df)
            load.progress[line_key] = committed_line = end_line
    return counts


def migrate_exports(
    store: Store,
    exports: Mapping[Table, DataFrame],
    run_id: str | None = None,
    through_line: int | None = None,
    lines_per_commit: int = LINES_PER_COMMIT,
) -> dict[str, LineCounts]:
    """Upsert the catalogs, then append hires up to ``through_line`` that are valid against them.

    Without a ``run_id`` this is a single commit. A rerun leaves the tables unchanged but logs its
    rejected lines again. Runs that share a ``run_id`` commit about ``lines_per_commit`` lines at a
    time and resume from the last commit, so each line is loaded or logged exactly once, even after
    a crash. Raises ``ValueError`` if previously processed lines have changed or moved.
    Returns the counts of the lines processed by this call, keyed by table name.
    """
    if run_id:
        line_limits = {HIRES: through_line}
        return {
            table.name: _resume_export_load(
                store,
                table,
                exports[table],
                run_id,
                line_limits.get(table),
                lines_per_commit,
            )
            for table in STORED_TABLES
        }
    with store.load() as load:
        counts = run_concurrently(
            store.spark,
            lambda table: merge_catalog(load, table, exports[table]),
            CATALOGS,
        )
        counts[HIRES] = _load_export(
            load, HIRES, _filter_line_range(exports[HIRES], None, through_line)
        )
    return {table.name: line_counts for table, line_counts in counts.items()}


def migrate(
    spark: SparkSession,
    data_dir: str,
    table_dir: str,
    log_dir: str | None = None,
    run_id: str | None = None,
    through_line: int | None = None,
    lines_per_commit: int = LINES_PER_COMMIT,
) -> dict[str, LineCounts]:
    """Run ``migrate_exports`` on the exports in ``data_dir``, creating the store if needed."""
    exports = run_concurrently(
        spark, lambda table: read_export(spark, data_dir, table), STORED_TABLES
    )
    store = Store(spark, table_dir, log_dir)
    return migrate_exports(store, exports, run_id, through_line, lines_per_commit)


def migration_summary(store: Store) -> DataFrame:
    """Count lines ``loaded`` and ``rejected`` and rows ``stored`` per freshly migrated table.

    Counts come from the written tables and reject log, so they reflect what was persisted.
    """
    table_counts = {
        table: store.read(table, "line_count").selectExpr(
            "sum(coalesce(line_count, 1)) AS loaded", "count(*) AS stored"
        )
        for table in STORED_TABLES
    }
    rejects_df = store.rejects().selectExpr("`table` AS table_name", "1 AS rejected")
    counts_df = union_all(union_tables(table_counts), rejects_df)
    return counts_df.groupBy("table_name").agg(
        *sum_columns(["loaded", "rejected", "stored"])
    )
