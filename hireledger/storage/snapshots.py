"""Back up and restore stored tables using Avro snapshots."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.schemas import DEPARTMENTS, HIRES, JOBS, STORED_TABLES, Table, get_table
from hireledger.storage.commits import CommitLog
from hireledger.storage.files import FileSystem
from hireledger.storage.store import Load, Store

logger = logging.getLogger(__name__)

# Spark 4 ships this data source; only its short name "avro" needs the separate connector.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Avro record names, which external readers use for schema resolution.
_RECORD_NAMES = {DEPARTMENTS: "Department", JOBS: "Job", HIRES: "HiredEmployee"}


class DuplicateIdsError(ValueError):
    """A snapshot violates its table's primary key because ``count`` ids are duplicated."""

    def __init__(self, path: str, count: int, example_id: int):
        super().__init__(
            f"{path} repeats {count} ids, such as {example_id}; nothing was restored"
        )
        self.count = count


def avro_schema(table: Table, narrow_ids: bool = False) -> str:
    """Return the fixed Avro schema of ``table``, with non-nullable fields in column order."""
    avro_types = {"bigint": "int" if narrow_ids else "long", "string": "string"}
    fields = [
        {"name": name, "type": avro_types[dtype]} for name, dtype in table.types.items()
    ]
    return json.dumps(
        {"type": "record", "name": _RECORD_NAMES[table], "fields": fields}
    )


def _downcast_ids(df: DataFrame, table: Table) -> DataFrame:
    id_cols = [name for name, dtype in table.types.items() if dtype == "bigint"]
    overflow_messages = {
        name: F.format_string(f"{name} %d does not fit 32 bits", name)
        for name in id_cols
    }
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).try_cast("int"), F.raise_error(message))
            for name, message in overflow_messages.items()
        }
    )


def write_snapshot(
    df: DataFrame, table: Table, backup_dir: str, narrow_ids: bool = False
) -> str:
    """Write ``df`` as the current snapshot of ``table`` in ``backup_dir`` and return its path.

    The previous snapshot stays current until the new one is complete. ``narrow_ids`` writes
    32-bit ids for legacy readers and fails on overflow instead of wrapping around.
    """
    commit_log = CommitLog(df.sparkSession, f"{backup_dir}/{table.name}")
    draft = commit_log.latest().successor()
    path = draft.new_folder(commit_log.root)
    snapshot_df = df.select(*table.columns)
    if narrow_ids:
        snapshot_df = _downcast_ids(snapshot_df, table)
    snapshot_df.write.format(AVRO).option(
        "avroSchema", avro_schema(table, narrow_ids)
    ).save(path)
    draft.folders[table.name] = [path]
    commit_log.publish(draft)
    logger.info("%s: snapshot written to %s", table.name, path)
    return path


def snapshot_path(spark: SparkSession, table: Table, backup_dir: str) -> str:
    """Return the path of the current snapshot of ``table``, or raise ``FileNotFoundError``.

    Uses the latest snapshot from ``write_snapshot``, falling back to the file ``<table>.avro``.
    """
    latest = CommitLog(spark, f"{backup_dir}/{table.name}").latest()
    if table.name in latest.folders:
        return latest.folders[table.name][0]
    fallback_path = f"{backup_dir}/{table.name}.avro"
    if not FileSystem(spark, backup_dir).exists(fallback_path):
        raise FileNotFoundError(f"no snapshot of {table.name} in {backup_dir}")
    return fallback_path


def read_snapshot(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the Avro file or folder at ``path``, widening 32-bit ids to bigint."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no snapshot of {table.name} at {path}")
    actual_cols = spark.read.format(AVRO).load(path).columns
    if actual_cols != table.columns:
        raise ValueError(
            f"{path} is not a snapshot of {table.name}: its fields are {actual_cols}"
        )
    return spark.read.format(AVRO).schema(table.schema).load(path)


def backup_table(
    store: Store, table_name: str, backup_dir: str, narrow_ids: bool = False
) -> str:
    """Snapshot a stored table as is and return the snapshot's path."""
    table = get_table(table_name)
    return write_snapshot(store.read(table), table, backup_dir, narrow_ids)


def load_snapshot(load: Load, table: Table, path: str) -> int:
    """Replace ``table`` with the snapshot at ``path`` within ``load`` and return the row count.

    Duplicate ids, even in identical records, raise ``DuplicateIdsError``, which must abort the
    load. The check scans only the id column of the uncommitted Parquet copy, so the Avro records
    are decoded only once.
    """
    restored_count = load.replace(table, read_snapshot(load.spark, table, path))["rows"]
    duplicates_df = load.read(table).groupBy("id").count().filter("count > 1")
    duplicate_count, example_id = duplicates_df.selectExpr(
        "count(*)", "min(id)"
    ).first()
    if duplicate_count:
        raise DuplicateIdsError(path, duplicate_count, example_id)
    load.report(table, restored=restored_count)
    return restored_count


def restore_table(
    store: Store,
    table_name: str,
    backup_dir: str | None = None,
    path: str | None = None,
) -> int:
    """Atomically replace a stored table with a snapshot and return the row count.

    Uses the snapshot at ``path`` if given, otherwise the current one in ``backup_dir``. Only id
    uniqueness is checked, and nothing cascades: hires remain even if their department is removed.
    """
    table = get_table(table_name)
    if path is None and backup_dir is None:
        raise ValueError("give a backup folder or the path of a snapshot")
    path = path or snapshot_path(store.spark, table, backup_dir)
    with store.load() as load:
        return load_snapshot(load, table, path)


@dataclass(frozen=True)
class RestoreResult:
    """The number of restored ``records`` or, on failure, None and the number of duplicate ids."""

    records: int | None
    repeated_ids: int = 0


def restore_all(store: Store, backup_dir: str) -> dict[str, RestoreResult]:
    """Restore each stored table independently from ``backup_dir`` and return results by name.

    A table whose snapshot has duplicate ids is skipped. If a snapshot is missing, no table changes.
    """
    paths = {
        table.name: snapshot_path(store.spark, table, backup_dir)
        for table in STORED_TABLES
    }
    results = {}
    for name, path in paths.items():
        try:
            results[name] = RestoreResult(restore_table(store, name, path=path))
        except DuplicateIdsError as error:
            logger.warning("%s: %s", name, error)
            results[name] = RestoreResult(None, error.count)
    return results
