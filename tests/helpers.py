"""Test helpers for building small DataFrames and comparing results."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hireledger.schemas import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(schema: Table | str, rows) -> pa.Table:
    """Build an Arrow table from tuples with the given schema."""
    types = (schema if isinstance(schema, Table) else Table("", schema)).types
    fields = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()])
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], fields
    )


def make_df(spark, schema: Table | str, rows):
    """Build a DataFrame from tuples with the given schema."""
    return spark.createDataFrame(arrow_table(schema, rows))


@contextmanager
def settings(spark, overrides: dict):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def shuffled(spark, build_df) -> Counter:
    """Build and execute a DataFrame and return its shuffle metrics.

    ``rows`` is the number of shuffle records written; ``written`` and ``read`` are in bytes.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    metrics = Counter()
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
        metrics["rows"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.shuffleWriteBytes()
        metrics["read"] += stage.shuffleReadBytes()
    return metrics


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to hashable tuples, normalizing timestamps to naive UTC."""
    return [
        tuple(map(_normalize_value, row)) for row in zip(*table.to_pydict().values())
    ]


def rows(df) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return to_tuples(df.toArrow())


def row_multiset(df) -> Counter:
    """Collect a DataFrame as a multiset of rows for order-insensitive comparison."""
    return Counter(rows(df))


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read one of a dataset's Parquet tables as tuples, without Spark."""
    return to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table of the dataset registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_rows(table: pa.Table) -> Counter:
    def round_float(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(tuple(map(round_float, row)) for row in to_tuples(table))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"


def local_path(uri: str) -> Path:
    """Convert a ``file:`` URI reported by Spark to a local path."""
    return Path(uri.removeprefix("file:"))


def read_log_lines(store) -> list[str]:
    """Read the lines of a store's reject log, without Spark."""
    files = (
        file
        for folder in store.log_folders()
        for file in local_path(folder).glob("part-*")
    )
    return [
        line.decode()
        for file in sorted(files)
        for line in file.read_bytes().splitlines()
    ]


def read_ids(store, table: Table) -> list[int]:
    """Return the sorted IDs in a table, including duplicates."""
    return sorted(row[0] for row in rows(store.read(table)))


def request(
    request_id: int, table: Table, *records: tuple, at=datetime(2021, 1, 1)
) -> tuple:
    """Build a row of the requests table that posts ``records`` to ``table``."""
    body = json.dumps(
        {"records": [dict(zip(table.columns, record)) for record in records]}
    )
    return request_id, at, table.name, body
