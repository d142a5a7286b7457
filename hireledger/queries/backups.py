"""Queries that create snapshots, restore from them, and preview the impact of a restore."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs import recovery
from hireledger.operators.frames import union_tables
from hireledger.plans import store_audits
from hireledger.schemas import CATALOGS, HIRES, STORED_TABLES, Table
from hireledger.session import create_scratch_folder, run_concurrently
from hireledger.sources.dataset import Dataset
from hireledger.storage.snapshots import (
    backup_table,
    read_snapshot,
    restore_table,
    write_snapshot,
)
from hireledger.storage.store import Store


def backup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the three stored tables to Avro, and read every record back."""
    store = Dataset(spark, data_dir).working_copy()
    backup_dir = create_scratch_folder(spark, "backups")
    paths = run_concurrently(
        spark, lambda table: backup_table(store, table.name, backup_dir), STORED_TABLES
    )
    return union_tables(
        {table: read_snapshot(spark, table, path) for table, path in paths.items()}
    )


def _write_earlier_snapshots(data: Dataset, tables: Sequence[Table]) -> str:
    """Write the dataset's backups of ``tables`` as snapshots and return their directory."""
    backup_dir = create_scratch_folder(data.spark, "backups")
    run_concurrently(
        data.spark,
        lambda table: write_snapshot(data.backup(table), table, backup_dir),
        tables,
    )
    return backup_dir


def _restore_store(data: Dataset, tables: Sequence[Table]) -> Store:
    store = data.working_copy()
    backup_dir = _write_earlier_snapshots(data, tables)
    for table in tables:
        restore_table(store, table.name, backup_dir)
    return store


def restore_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the hires table with its snapshot and return the restored rows."""
    return _restore_store(Dataset(spark, data_dir), [HIRES]).read(HIRES)


def restore_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore only the departments and jobs tables, and count hires per catalog entry."""
    store = _restore_store(Dataset(spark, data_dir), CATALOGS)
    entries = union_tables({catalog: store.read(catalog) for catalog in CATALOGS})
    return store_audits.with_hire_counts(entries, store.read(HIRES))


def recover_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from snapshots and replay the feed; ``seq`` is set on replayed hires."""
    data = Dataset(spark, data_dir)
    store = Store(spark, create_scratch_folder(spark, "recovery"))
    recovery.recover(store, _write_earlier_snapshots(data, STORED_TABLES), data.feed)
    return store.read(HIRES, "seq")


def restore_missing_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing hires from the snapshot, returning each one's status and reject reason."""
    data = Dataset(spark, data_dir)
    with data.working_copy().load() as load:
        result = recovery.restore_missing_hires(load, data.backup(HIRES))
    return result.verdicts.selectExpr(*HIRES.columns, "stored AS restored", "reason")


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hires that a restore would delete, reinsert or revert."""
    data = Dataset(spark, data_dir)
    return store_audits.backup_diff(data.hires, data.backup(HIRES))


def restore_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires left without a department or job for each combination of restored tables."""
    data = Dataset(spark, data_dir)
    backups = {table: data.backup(table) for table in STORED_TABLES}
    return store_audits.restore_impact(data.tables(STORED_TABLES), backups)


def backup_int_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that are out of range for snapshot readers that use 32-bit integers."""
    return store_audits.ids_beyond_32_bits(
        Dataset(spark, data_dir).tables(STORED_TABLES)
    )
