"""Queries that validate and process JSON batch requests."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs.answers import RESPONSES_WITH_ERRORS, RESPONSES
from hireledger.jobs.ingest import ingest_requests, process_requests
from hireledger.operators.frames import union_tables
from hireledger.plans import reports
from hireledger.schemas import CATALOGS, DEPARTMENTS, HIRES, JOBS, Table
from hireledger.session import create_scratch_folder
from hireledger.sources.dataset import Dataset
from hireledger.sources.requests import (
    MAX_RECORDS,
    validate_requests,
    extract_table_records,
)
from hireledger.storage.store import Store


def batch_gate(
    spark: SparkSession, data_dir: str, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Check that each request is well formed and report the reason for any failure."""
    validated = validate_requests(Dataset(spark, data_dir).requests, max_records)
    return validated.select("request_id", "verdict", "record_count", "bad_records")


def explode_hire_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed hire requests into typed records, without applying business rules."""
    return extract_table_records(Dataset(spark, data_dir).requests, HIRES)


def explode_catalog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed department and job requests into typed records."""
    requests = Dataset(spark, data_dir).requests
    return union_tables(
        {catalog: extract_table_records(requests, catalog) for catalog in CATALOGS}
    )


def _process_requests(
    spark: SparkSession, data_dir: str, *target_tables: Table
) -> Store:
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    with store.load() as load:
        ingest_requests(load, data.requests, target_tables)
    return store


def ingest_department_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest department requests and return the table; ``request_id`` is set on new rows."""
    return _process_requests(spark, data_dir, DEPARTMENTS).read(
        DEPARTMENTS, "request_id"
    )


def ingest_job_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job requests and return the table; ``request_id`` is set on new rows."""
    return _process_requests(spark, data_dir, JOBS).read(JOBS, "request_id")


def ingest_hire_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest hire requests, validated against the stored catalogs, and return inserted hires."""
    return (
        _process_requests(spark, data_dir, HIRES)
        .read(HIRES, "request_id")
        .filter("request_id IS NOT NULL")
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests in arrival order and return each one's status and counts."""
    return _process_requests(spark, data_dir).read(RESPONSES)


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests, write the responses, and read them back with errors as strings."""
    data = Dataset(spark, data_dir)
    response_dir = f"{create_scratch_folder(spark, 'outbox')}/answers"
    process_requests(data.working_copy(), data.requests, response_dir)
    errors_expr = (
        "transform(errors, error -> concat_ws(': ', error.record_index, error.reason))"
    )
    responses = spark.read.schema(RESPONSES_WITH_ERRORS.schema).json(response_dir)
    return responses.selectExpr(*RESPONSES.columns, f"{errors_expr} AS errors")


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests and return the rejected records from the reject log."""
    store = _process_requests(spark, data_dir)
    rejects = store.rejects(
        "request_id", "record_index", record_type="struct<id: bigint>"
    )
    return rejects.selectExpr(
        "request_id", "record_index", "`table` AS target", "record.id AS id", "reason"
    )


def ingest_and_rank_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests, then return above-average departments from the updated tables."""
    store = _process_requests(spark, data_dir)
    return reports.departments_above_average(store.read(HIRES), store.read(DEPARTMENTS))
