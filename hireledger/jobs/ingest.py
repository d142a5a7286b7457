"""Validated inserts: each function applies one type of input to an open load.

All follow the same steps: validate records against the row-level rules, append the first valid
record for each new id, and log every other record with its rejection reason.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.csv_text import csv_fields
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.functions.text import integer_value
from hireledger.jobs.answers import RESPONSES_WITH_ERRORS, CREATED, RESPONSES, answers
from hireledger.jobs.deliveries import Delivery
from hireledger.operators.admission import admit, candidate_stored_ids
from hireledger.operators.frames import observe_metrics
from hireledger.operators.validation import check_hires
from hireledger.schemas import (
    CATALOGS,
    DEPARTMENTS,
    HIRES,
    INTEGER_FIELDS,
    JOBS,
    STORED,
    Table,
)
from hireledger.session import materialize, run_concurrently, staged
from hireledger.sources.exports import parse_export_records
from hireledger.sources.requests import MAX_RECORDS, validate_requests, explode_records
from hireledger.storage.files import FileSystem
from hireledger.storage.store import Applied, Load, Store

FEED_RECEIPTS = Table("feed_receipts", "seq bigint")

_REQUEST_ORDER = ("request_id", "record_index")
# Avoids writing a small file per task when a batch has many hires but few catalog records.
_MIN_TASK_RECORDS = 10_000
_REFUSED_KEY = "refused"


def _admit_checked_hires(
    load: Load, validated: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Run ``admit`` on validated hires, materializing them first to avoid recomputation."""
    validated = materialize(validated)
    return admit(
        validated,
        candidate_stored_ids(load.read(HIRES), validated.filter("reason IS NULL")),
        order_cols,
    )


def _validate_hires(load: Load, records: DataFrame) -> DataFrame:
    return check_hires(records, load.read(DEPARTMENTS), load.read(JOBS))


def _validate_hire_fields(load: Load, records: DataFrame) -> DataFrame:
    """Validate records with five string columns, preserving the original id strings in ``raw``."""
    return _validate_hires(load, records.withColumn("raw", F.struct(*INTEGER_FIELDS)))


def _fields_as_log_map() -> Column:
    """Convert a ``_validate_hire_fields`` record to a map, since logged structs omit nulls."""
    value_cols = (
        f"raw.{name}" if name in INTEGER_FIELDS else name for name in HIRES.columns
    )
    return F.map_from_arrays(F.lit(HIRES.columns), F.array(*value_cols))


def _keep_raw_for_rejects(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("raw", F.expr("IF(reason IS NULL, NULL, raw)"))


def ingest_hire_export(
    load: Load, lines: DataFrame, order_cols: Sequence[str] = ("line_no",)
) -> Applied:
    """Append the new, valid lines of a hires export and log rejects with all their fields.

    ``order_cols`` uniquely identifies each line. The raw text is dropped before deduplication, and
    only the rejects are joined back to it.
    """
    validated = _validate_hires(load, parse_export_records(lines, HIRES)).select(
        *order_cols, "id", "reason"
    )
    rejects = (
        _admit_checked_hires(load, validated, order_cols)
        .filter("reason IS NOT NULL")
        .drop("id")
    )
    labeled_lines = lines.join(rejects, list(order_cols), "left").fillna(
        {"outcome": STORED}
    )
    outcomes = (
        parse_export_records(labeled_lines, HIRES)
        .withColumns({name: integer_value(name) for name in INTEGER_FIELDS})
        .withColumnRenamed("line", "raw")
        .drop("field_count")
    )
    return load.apply(HIRES, _keep_raw_for_rejects(outcomes), csv_fields("raw"))


def ingest_hire_fields(
    load: Load, records: DataFrame, order_cols: Sequence[str]
) -> Applied:
    """Like ``ingest_hire_export``, but for records already split into five string columns."""
    outcomes = _admit_checked_hires(
        load, _validate_hire_fields(load, records), order_cols
    )
    return load.apply(HIRES, _keep_raw_for_rejects(outcomes), _fields_as_log_map())


def ingest_feed(load: Load, feed: DataFrame) -> Applied:
    """Apply feed records in ``seq`` order, skipping those processed by an earlier load.

    A redelivered record is never stored or logged again, however late it arrives.
    """
    validated = Delivery.of(feed).unseen(
        _validate_hire_fields(load, feed), load, FEED_RECEIPTS
    )
    incoming_ids = with_pushdown_barrier(feed, value=integer_value("id")).selectExpr(
        "value AS id"
    )
    outcomes = admit(
        validated, candidate_stored_ids(load.read(HIRES), incoming_ids), ["seq"]
    )
    return load.apply(
        HIRES, _keep_raw_for_rejects(outcomes), _fields_as_log_map(), FEED_RECEIPTS
    )


def _catalog_ids_with_request(existing: DataFrame, result: Applied | None) -> DataFrame:
    """Return catalog ids with the ``request_id`` that inserted each, null for pre-existing ids."""
    ids = existing.selectExpr("id", "bigint(NULL) AS request_id")
    return (
        ids.union(result.verdicts.filter("stored").select(*ids.columns))
        if result
        else ids
    )


def _insert_request_records(
    load: Load, records: DataFrame, row_counts: dict[str, int]
) -> dict[str, Applied]:
    """Insert typed request records, catalogs first. ``row_counts`` is keyed by table name."""

    def select_records(table: Table) -> DataFrame:
        df = records.filter(f"table_name = '{table.name}'").select(
            *_REQUEST_ORDER, *table.columns
        )
        return df.coalesce(row_counts[table.name] // _MIN_TASK_RECORDS + 1)

    def insert(table: Table, validated: DataFrame, existing: DataFrame) -> Applied:
        return load.apply(
            table, admit(validated, existing, _REQUEST_ORDER), F.struct(*table.columns)
        )

    def insert_catalog_records(catalog: Table) -> Applied:
        valid_records = select_records(catalog).selectExpr(
            "*", "string(NULL) AS reason"
        )
        return insert(catalog, valid_records, load.read(catalog))

    existing_catalogs = {
        catalog: load.read(catalog) for catalog in CATALOGS if row_counts[HIRES.name]
    }
    target_catalogs = [catalog for catalog in CATALOGS if row_counts[catalog.name]]
    results = run_concurrently(load.spark, insert_catalog_records, target_catalogs)
    if row_counts[HIRES.name]:
        catalogs = (
            _catalog_ids_with_request(ids, results.get(catalog))
            for catalog, ids in existing_catalogs.items()
        )
        validated = check_hires(select_records(HIRES), *catalogs, as_of="request_id")
        existing_ids = candidate_stored_ids(load.read(HIRES), select_records(HIRES))
        results[HIRES] = insert(HIRES, validated, existing_ids)
    return {table.name: result for table, result in results.items()}


def ingest_requests(
    load: Load,
    requests: DataFrame,
    target_tables: Sequence[Table] = (),
    max_records: int = MAX_RECORDS,
    explain: bool = False,
) -> dict[str, Applied]:
    """Apply JSON batch requests as if they were processed sequentially in ``request_id`` order.

    A malformed request is refused entirely and logs no rejects. A hire can reference departments
    and jobs from earlier requests, but not later ones. Each request's status and counts are
    appended to ``RESPONSES``, along with its errors if ``explain`` is set. If ``target_tables`` is
    given, requests for other targets are ignored. Returns a result for each table that received
    records, keyed by table name.
    """
    if target_tables:
        requests = requests.filter(
            F.col("target").isin(*(table.name for table in target_tables))
        )
    count_exprs = {
        name: F.expr(f"count_if(coalesce(table_name, '{_REFUSED_KEY}') = '{name}')")
        for name in (DEPARTMENTS.name, JOBS.name, HIRES.name, _REFUSED_KEY)
    }
    observed, observation = observe_metrics(
        explode_records(validate_requests(requests, max_records, explain)), count_exprs
    )
    with staged(observed, "table_name") as records:
        row_counts = observation.get
        results = _insert_request_records(load, records, row_counts)
        response_count = load.append(RESPONSES, answers(records, results, explain))[
            "rows"
        ]
    load.report(RESPONSES, requests=response_count, refused=row_counts[_REFUSED_KEY])
    return results


@dataclass(frozen=True)
class RequestCounts:
    """Counts of inserted records, rejected records and requests that were refused entirely."""

    inserted: int
    rejected: int
    refused: int


def process_requests(
    store: Store, requests: DataFrame, response_dir: str | None = None
) -> RequestCounts:
    """Run ``ingest_requests`` as one load and optionally export responses to ``response_dir``.

    The directory must not exist yet. Responses are written as JSON lines only after the load
    commits, and also remain in ``RESPONSES_WITH_ERRORS``.
    """
    if response_dir and FileSystem(store.spark, response_dir).exists(response_dir):
        raise ValueError(f"the folder for the answers exists already: {response_dir}")
    with store.load() as load:
        results = ingest_requests(load, requests, explain=True).values()
        responses = load.last_appended(RESPONSES_WITH_ERRORS)
    if response_dir:
        responses.write.json(response_dir, ignoreNullFields=True)
    return RequestCounts(
        inserted=sum(result.inserted for result in results),
        rejected=sum(result.rejected for result in results),
        refused=responses.filter(F.col("status") != CREATED).count(),
    )
