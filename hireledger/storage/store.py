"""Parquet tables and the reject log, updated together by transactional loads."""

import logging
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.frames import observe_metrics
from hireledger.schemas import LINEAGE_TYPES, OUTCOMES, STORED, STORED_TABLES, Table
from hireledger.storage.commits import (
    FOLDER_GLOB,
    Commit,
    CommitLog,
    parse_folder_version,
)
from hireledger.storage.files import FileSystem

logger = logging.getLogger(__name__)

_LOG = "reject_log"
_STORED_PARTITION = "/stored=true"


def _empty_df(spark: SparkSession, types: dict[str, str]) -> DataFrame:
    null_exprs = (f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in types.items())
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _ddl(types: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def _read(
    spark: SparkSession, table: Table, folders: Sequence[str], *lineage_cols: str
) -> DataFrame:
    types = table.types | {name: LINEAGE_TYPES[name] for name in lineage_cols}
    if not folders:
        return _empty_df(spark, types)
    reader = spark.read.schema(_ddl(types))
    return reader.parquet(*folders, recursiveFileLookup=not table.partition_by)


class Store:
    """Tables under ``table_dir`` and their reject log under ``log_dir``.

    A missing store is initialized with three empty tables unless ``create`` is false. ``log_dir``
    defaults to the location of the latest rejects, or to a folder inside ``table_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        log_dir: str | None = None,
        create: bool = True,
    ):
        self.spark = spark
        self._commits = CommitLog(spark, table_dir)
        self.table_dir = self._commits.root
        if self._commits.latest().version == 0:
            if not create:
                raise FileNotFoundError(f"no store in {table_dir}")
            self._commits.publish(
                Commit(1, {table.name: [] for table in STORED_TABLES})
            )
        if log_dir is None:
            log_folders = self.log_folders()
            log_dir = (
                dirname(log_folders[-1]) if log_folders else f"{self.table_dir}/{_LOG}"
            )
        log_fs = FileSystem(spark, log_dir)
        log_fs.make_folder(log_dir)
        self.log_dir = log_fs.absolute(log_dir)

    def read(self, table: Table, *lineage_cols: str) -> DataFrame:
        """Read the committed rows of ``table``, with the requested lineage columns appended."""
        return _read(self.spark, table, self.folders(table), *lineage_cols)

    def folders(self, table: Table) -> list[str]:
        """Return the data folders of ``table`` in the latest commit."""
        return list(self._commits.latest().folders.get(table.name, []))

    def log_folders(self) -> list[str]:
        """Return the committed JSON Lines folders of the reject log, oldest first."""
        return list(self._commits.latest().folders.get(_LOG, []))

    def rejects(self, *lineage_cols: str, record_type: str = "string") -> DataFrame:
        """Read the reject log. ``record`` is a JSON string unless ``record_type`` sets a schema."""
        types = dict(
            timestamp="string", table="string", record=record_type, reason="string"
        )
        types |= {name: LINEAGE_TYPES[name] for name in lineage_cols}
        folders = self.log_folders()
        if not folders:
            return _empty_df(self.spark, types)
        return self.spark.read.schema(_ddl(types)).json(folders)

    def history(self) -> Iterator[Commit]:
        """Yield every commit, newest first, with the counts reported by its load."""
        for version in range(self._commits.latest().version, 0, -1):
            yield self._commits.read(version)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced tables and failed loads, for a retention job to delete.

        The store itself deletes nothing, as a reader may still be using an earlier version.
        Folders that an in-progress load could still commit are excluded.
        """
        latest = self._commits.latest()
        in_use = {
            path.removesuffix(_STORED_PARTITION)
            for paths in latest.folders.values()
            for path in paths
        }
        existing = {
            path
            for parent in (f"{self.table_dir}/*", self.log_dir)
            for path in FileSystem(self.spark, parent).paths_like(
                f"{parent}/{FOLDER_GLOB}"
            )
        }
        return sorted(
            path
            for path in existing - in_use
            if parse_folder_version(path) <= latest.version
        )

    @contextmanager
    def load(self) -> Iterator["Load"]:
        """Open a transaction whose writes are committed atomically if the block succeeds."""
        latest = self._commits.latest()
        draft = latest.successor()
        yield Load(self, draft)
        if draft != latest.successor():
            self._commits.publish(draft)
            for name, counts in draft.counts.items():
                logger.info("%s, version %d: %s", name, draft.version, counts)


@dataclass(frozen=True)
class Applied:
    """The result of ``Load.apply``: the persisted validation results and counts by outcome."""

    verdicts: DataFrame
    inserted: int
    invalid: int
    duplicate: int

    @property
    def rejected(self) -> int:
        """The number of records written to the reject log instead of the table."""
        return self.invalid + self.duplicate


class Load:
    """A store transaction, opened by ``Store.load``. Reads include its own uncommitted writes."""

    def __init__(self, store: Store, draft: Commit):
        self.spark = store.spark
        self._store = store
        self._draft = draft

    @property
    def progress(self) -> dict[str, int]:
        """The processing checkpoint of each input. Updates are committed with the data."""
        return self._draft.progress

    def has(self, table: Table) -> bool:
        """Return True if ``table`` exists, even if it is empty."""
        return table.name in self._draft.folders

    def read(self, table: Table, *lineage_cols: str) -> DataFrame:
        """Read ``table``, including this load's uncommitted changes."""
        return _read(
            self.spark, table, self._draft.folders.get(table.name, []), *lineage_cols
        )

    def read_new(self, table: Table, reader: str) -> tuple[DataFrame, bool]:
        """Return ``(df, True)`` with the rows appended to ``table`` since ``reader`` last read it.

        On the first read, or if the table has since been replaced, return all rows and False.
        """
        checkpoint_key = f"{table.name} read by {reader}"
        folders = self._draft.folders[table.name]

        def compute_checksum(folder_count: int) -> int:
            paths = (
                path.removeprefix(self._store.table_dir)
                for path in folders[:folder_count]
            )
            return zlib.crc32("\n".join(paths).encode())

        offset = self.progress.get(f"{checkpoint_key}/folders", 0)
        is_incremental = self.progress.get(
            f"{checkpoint_key}/digest"
        ) == compute_checksum(offset)
        self.progress[f"{checkpoint_key}/folders"] = len(folders)
        self.progress[f"{checkpoint_key}/digest"] = compute_checksum(len(folders))
        return (
            _read(self.spark, table, folders[offset:] if is_incremental else folders),
            is_incremental,
        )

    def last_appended(self, table: Table) -> DataFrame:
        """Read the rows added to ``table`` by the latest ``append``."""
        return _read(self.spark, table, self._draft.folders[table.name][-1:])

    def report(self, table: Table, **counts: int) -> None:
        """Record counts for ``table`` in the commit and in the application log."""
        self._draft.counts.setdefault(table.name, {}).update(counts)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as ``table`` without copying or modifying it."""
        self._draft.folders[table.name] = [FileSystem(self.spark, path).absolute(path)]

    def forget(self, table: Table) -> None:
        """Drop ``table`` from the store without deleting its files."""
        self._draft.folders.pop(table.name, None)

    def replace(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> dict[str, int]:
        """Replace the contents of ``table`` with ``rows`` and return metrics as ``append`` does."""
        self._draft.folders[table.name] = []
        return self.append(table, rows, **metrics)

    def append(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> dict[str, int]:
        """Append ``rows`` to ``table``.

        Returns the row count (key ``rows``) and the ``metrics`` observed during the write.
        """
        folder = self._draft.new_folder(f"{self._store.table_dir}/{table.name}")
        observed_df, observation = observe_metrics(
            rows, {"rows": F.count("*"), **metrics}
        )
        observed_df.write.partitionBy(*table.partition_by).parquet(folder)
        self._add_folder(table.name, folder)
        return observation.get

    def compact(self, table: Table, threshold_bytes: int = 2**30) -> int:
        """Compact folders smaller than ``threshold_bytes`` and return the number of rows rewritten.

        Rows are sorted by the first column so that each file covers a narrow range of ids.
        """
        folders = self._draft.folders.get(table.name, [])
        small_folders = {
            path
            for path in folders
            if FileSystem(self.spark, path).size(path) < threshold_bytes
        }
        if len(small_folders) < 2:
            return 0
        lineage_cols = (name for name in LINEAGE_TYPES if name not in table.columns)
        df = _read(self.spark, table, sorted(small_folders), *lineage_cols)
        self._draft.folders[table.name] = [
            path for path in folders if path not in small_folders
        ]
        return self.append(table, df.orderBy(table.columns[0]))["rows"]

    def log(self, table: Table, rejects_df: DataFrame, record: Column) -> int:
        """Log one JSON line per rejected row, with ``record`` as its payload, and return the count.

        ``rejects_df`` must have a ``reason`` column. Its lineage columns are also logged so that
        every entry can be traced back to its source.
        """
        log_df = rejects_df.select(
            F.lit(datetime.now(timezone.utc).isoformat()).alias("timestamp"),
            F.lit(table.name).alias("table"),
            record.alias("record"),
            "reason",
            *(name for name in LINEAGE_TYPES if name in rejects_df.columns),
        )
        folder = self._draft.new_folder(self._store.log_dir)
        observed_df, observation = observe_metrics(log_df, {"rows": F.count("*")})
        observed_df.write.json(folder, ignoreNullFields=True)
        reject_count = observation.get["rows"]
        if reject_count:
            self._add_folder(_LOG, folder)
        return reject_count

    def apply(
        self,
        table: Table,
        validated_df: DataFrame,
        record: Column,
        ledger: Table | None = None,
    ) -> Applied:
        """Append the accepted records in ``validated_df`` to ``table`` and ``log`` the rest.

        ``validated_df`` has the table's columns plus ``outcome`` and ``reason``. It is computed and
        written once, partitioned into accepted and rejected records. The accepted partition is
        then added to the table without a rewrite, so a record cannot be both stored and logged.
        If ``ledger`` is given, all records are appended to it regardless of outcome.
        """
        metrics = {
            outcome: F.expr(f"count_if(outcome = '{outcome}')") for outcome in OUTCOMES
        }
        flagged_df = validated_df.selectExpr("*", f"outcome = '{STORED}' AS stored")
        observed_df, observation = observe_metrics(flagged_df, metrics)
        folder = self._draft.new_folder(f"{self._store.table_dir}/{table.name}")
        observed_df.write.partitionBy("stored").parquet(folder)

        written_df = self.spark.read.schema(flagged_df.schema).parquet(folder)
        inserted, invalid, duplicate = (
            observation.get[outcome] for outcome in OUTCOMES
        )
        self.report(table, inserted=inserted, invalid=invalid, duplicate=duplicate)
        if inserted:
            self._add_folder(table.name, folder + _STORED_PARTITION)
        if invalid + duplicate:
            self.log(table, written_df.filter("NOT stored"), record)
        if ledger:
            self._add_folder(ledger.name, folder)
        return Applied(written_df, inserted, invalid, duplicate)

    def _add_folder(self, name: str, folder: str) -> None:
        self._draft.folders.setdefault(name, []).append(folder)
