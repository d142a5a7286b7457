"""Locate, read and write headerless CSV exports, and parse their fields by position."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.functions.csv_text import file_safe, unquoted, written_fields
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.schemas import Table
from hireledger.sources.dataset import EXPORTS, Dataset
from hireledger.sources.text_files import (
    parse_csv_records,
    read_physical_lines,
    strip_byte_order_marks,
)
from hireledger.storage.files import FileSystem


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as one ``line_no, file_name, line`` row per record."""
    records = parse_csv_records(read_physical_lines(spark.read, path))
    return strip_byte_order_marks(records).select("line_no", "file_name", "line")


def write_csv(lines: DataFrame, folder: str, split_by: tuple[str, ...] = ()) -> None:
    """Append ``lines`` to ``folder`` as CSV files whose paths sort in ``line_no`` order.

    The output is partitioned by the ``split_by`` columns. A large export is written in parallel
    as multiple files.
    """
    sorted_lines = lines.orderBy(*split_by, "line_no").select(
        *split_by, file_safe("line")
    )
    sorted_lines.write.mode("append").partitionBy(*split_by).text(folder)


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the export of ``table`` from ``data_dir``, one row per CSV record.

    The export is either raw CSV named after the table (``jobs.csv``, a file or a folder) or a
    Parquet table of records that already have line numbers (``job_csv.parquet``).
    """
    fs = FileSystem(spark, data_dir)
    dataset = Dataset(spark, data_dir)
    csv_path = f"{data_dir}/{table.name}.csv"
    parquet_path = dataset.path(EXPORTS[table])
    if fs.exists(csv_path):
        return read_csv(spark, csv_path)
    if fs.exists(parquet_path):
        return dataset.export(table)
    raise FileNotFoundError(
        f"no export of {table.name}: expected {csv_path} or {parquet_path}"
    )


def parse_export_records(lines: DataFrame, table: Table) -> DataFrame:
    """Add one string column per column of ``table``, matched by position, and ``field_count``.

    Missing fields are null, and extra fields are only counted.
    """
    field_exprs = (
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(table.columns)
    )
    return (
        with_pushdown_barrier(lines, fields=written_fields("line"))
        .selectExpr(*lines.columns, *field_exprs, "size(fields) AS field_count")
        .withColumns({name: unquoted(name) for name in table.columns})
    )
