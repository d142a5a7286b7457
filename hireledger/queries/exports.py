"""Queries that read, load and validate the historical CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs.ingest import ingest_hire_export
from hireledger.jobs.migration import merge_catalog, migrate, migration_summary
from hireledger.operators.frames import union_tables, union_all
from hireledger.plans import reports, store_audits
from hireledger.schemas import (
    CATALOGS,
    DEPARTMENTS,
    HIRES,
    JOBS,
    STORED_TABLES,
    Catalog,
    Table,
)
from hireledger.session import create_scratch_folder
from hireledger.sources.dataset import Dataset
from hireledger.sources.exports import parse_export_records, read_export, write_csv
from hireledger.storage.store import Store


def _scan_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    records = parse_export_records(read_export(spark, data_dir, table), table)
    return records.select("line_no", *table.columns, "field_count")


def scan_hire_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the hires export into five raw string fields and a field count."""
    return _scan_export(spark, data_dir, HIRES)


def scan_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of both catalog exports into raw id and name fields and a field count."""
    return union_tables(
        {table: _scan_export(spark, data_dir, table) for table in CATALOGS}
    )


def _create_store_dirs(spark: SparkSession) -> tuple[str, str]:
    base_dir = create_scratch_folder(spark, "migration")
    return f"{base_dir}/tables", f"{base_dir}/logs"


def _run_migration(spark: SparkSession, data_dir: str) -> Store:
    table_dir, log_dir = _create_store_dirs(spark)
    migrate(spark, data_dir, table_dir, log_dir)
    return Store(spark, table_dir, log_dir)


def migrate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all exports into an empty store and return hires with department and job names."""
    store = _run_migration(spark, data_dir)
    return reports.hire_details(
        store.read(HIRES), store.read(DEPARTMENTS), store.read(JOBS)
    )


def migrate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports as plain CSV files and migrate them, including quoted multiline fields."""
    csv_dir = create_scratch_folder(spark, "handover")
    for table in STORED_TABLES:
        write_csv(read_export(spark, data_dir, table), f"{csv_dir}/{table.name}.csv")
    return migrate_history(spark, csv_dir)


def migration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the migration and count loaded lines, rejected lines and stored rows per table."""
    return migration_summary(_run_migration(spark, data_dir))


def migration_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the migration and return each rejected line with its raw fields and reject reason."""
    rejects = _run_migration(spark, data_dir).rejects(
        "line_no", record_type="array<string>"
    )
    return rejects.selectExpr("`table` AS table_name", "line_no", "record", "reason")


def migrate_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the raw exports and build the quarterly report from the migrated tables."""
    store = _run_migration(spark, data_dir)
    return reports.hires_by_quarter(
        store.read(HIRES), store.read(DEPARTMENTS), store.read(JOBS)
    )


def resume_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a migration halfway, resume from saved state, and return each hire line's outcome."""
    table_dir, log_dir = _create_store_dirs(spark)
    lines = read_export(spark, data_dir, HIRES)
    median_line_no = lines.selectExpr("percentile_approx(line_no, 0.5)").first()[0]
    migrate(
        spark,
        data_dir,
        table_dir,
        log_dir,
        run_id="history",
        through_line=median_line_no,
    )
    migrate(spark, data_dir, table_dir, log_dir, run_id="history")

    store = Store(spark, table_dir, log_dir)
    stored = store.read(HIRES, "line_no").selectExpr(
        "line_no", "'stored' AS outcome", "id"
    )
    rejects = store.rejects("line_no").filter(f"`table` = '{HIRES.name}'")
    return union_all(stored, rejects.selectExpr("line_no", "'rejected' AS outcome"))


def _upsert_catalog_export(
    spark: SparkSession, data_dir: str, catalog: Catalog
) -> DataFrame:
    store = Dataset(spark, data_dir).working_copy()
    with store.load() as load:
        merge_catalog(load, catalog, read_export(spark, data_dir, catalog))
    return store.read(catalog, "action")


def upsert_departments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the departments export and return the table with the merge action for each id."""
    return _upsert_catalog_export(spark, data_dir, DEPARTMENTS)


def upsert_jobs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the jobs export and return the table with the merge action for each id."""
    return _upsert_catalog_export(spark, data_dir, JOBS)


def append_hires_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's new, valid hires to the hires table; ``line_no`` is set on new rows."""
    store = Dataset(spark, data_dir).working_copy()
    with store.load() as load:
        ingest_hire_export(load, read_export(spark, data_dir, HIRES))
    return store.read(HIRES, "line_no")


def catalog_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the entries a catalog upsert would insert or rename, with affected hire counts."""
    data = Dataset(spark, data_dir)
    exports = {catalog: read_export(spark, data_dir, catalog) for catalog in CATALOGS}
    return store_audits.catalog_upsert_preview(
        exports, data.tables(CATALOGS), data.hires
    )


def reconcile_csv_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, unstored, matching and differing records per file of the hires export."""
    data = Dataset(spark, data_dir)
    lines = read_export(spark, data_dir, HIRES)
    return store_audits.reconcile_export(lines, data.departments, data.jobs, data.hires)
