"""Access to a folder of Parquet inputs, each read with a fixed schema."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hireledger.schemas import DEPARTMENTS, HIRES, JOBS, STORED_TABLES, Table
from hireledger.session import repartition_small_scan, create_scratch_folder
from hireledger.storage.store import Store

FEED = Table(
    "hire_feed",
    "seq bigint, batch_id bigint, received_at timestamp,"
    " id string, name string, datetime string, department_id string, job_id string",
)
REQUESTS = Table(
    "ingest_requests",
    "request_id bigint, received_at timestamp, target string, body string",
)
REJECT_LOG = Table("reject_log", "line_no bigint, line string")
BACKUPS = {
    DEPARTMENTS: Table("department_backup", DEPARTMENTS.schema),
    JOBS: Table("job_backup", JOBS.schema),
    HIRES: Table("hire_backup", HIRES.schema),
}
EXPORTS = {
    DEPARTMENTS: Table("department_csv", "line_no bigint, line string"),
    JOBS: Table("job_csv", "line_no bigint, line string"),
    HIRES: Table("hire_csv", "line_no bigint, file_name string, line string"),
}


@dataclass(frozen=True)
class Dataset:
    """A read-only view of the tables and raw inputs in ``folder``, stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the Parquet path of ``table``."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table``."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def tables(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Return a mapping from each of ``tables`` to its DataFrame."""
        return {table: self.read(table) for table in tables}

    @property
    def departments(self) -> DataFrame:
        """The stored departments."""
        return self.read(DEPARTMENTS)

    @property
    def jobs(self) -> DataFrame:
        """The stored jobs."""
        return self.read(JOBS)

    @property
    def hires(self) -> DataFrame:
        """The stored hires."""
        return self.read(HIRES)

    @property
    def feed(self) -> DataFrame:
        """Unvalidated hires, delivered at least once. Rows with the same ``seq`` are duplicates."""
        return self.read(FEED)

    @property
    def requests(self) -> DataFrame:
        """JSON batch requests targeting the stored tables."""
        return repartition_small_scan(self.read(REQUESTS), "request_id")

    @property
    def reject_log(self) -> DataFrame:
        """Reject log lines written by earlier loads."""
        return repartition_small_scan(self.read(REJECT_LOG), "line_no")

    def backup(self, table: Table) -> DataFrame:
        """Read the backup snapshot of a stored table."""
        return self.read(BACKUPS[table])

    def export(self, table: Table) -> DataFrame:
        """Read the historical CSV export of a stored table, one row per record."""
        return self.read(EXPORTS[table])

    def working_copy(self) -> Store:
        """Create a scratch store as a shallow clone of the stored tables.

        It references their files instead of copying them. All changes go to its own folder.
        """
        store = Store(self.spark, create_scratch_folder(self.spark, "store"))
        with store.load() as load:
            for table in STORED_TABLES:
                load.adopt(table, self.path(table))
        return store
