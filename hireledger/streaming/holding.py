"""Buffer hires that arrive before their department.

Pending hires are kept in a table rather than per-key streaming state, because a single missing
department can have an unbounded number of them. Requests must arrive in ``received_at`` order;
the latest arrival time seen acts as the watermark for expiring pending hires.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireledger.functions.datetimes import SECONDS_PER_HOUR
from hireledger.schemas import DEPARTMENTS, HIRES, Table
from hireledger.session import repartition_small_scan, materialize
from hireledger.sources.requests import validate_requests, explode_records
from hireledger.storage.store import Load, Store
from hireledger.streaming.runner import StreamSink

_RECORD_SCHEMA = (
    f"request_id bigint, record_index int, received_at timestamp, {HIRES.schema}"
)
_DECISION_SCHEMA = f"{_RECORD_SCHEMA}, status string, released_at timestamp"

POSTINGS = Table("department_postings", "department_id bigint, posted_at timestamp")
HELD = Table("held_hires", _RECORD_SCHEMA)
CLEARED = Table("cleared_hires", _DECISION_SCHEMA)
QUARANTINE = Table("quarantined_hires", _DECISION_SCHEMA)


def _hold_batch(load: Load, requests: DataFrame, hold_hours: int) -> None:
    watermark = requests.selectExpr("unix_micros(max(received_at))").first()[0]
    if watermark is None:
        return
    records_df = materialize(
        explode_records(
            validate_requests(repartition_small_scan(requests, "request_id"))
        )
    )

    posted_df = records_df.filter(f"table_name = '{DEPARTMENTS.name}'")
    first_posted_df = posted_df.groupBy(F.expr("id AS department_id")).agg(
        F.expr("min(received_at) AS posted_at")
    )
    load.append(
        POSTINGS,
        first_posted_df.join(load.read(POSTINGS), "department_id", "left_anti"),
    )

    departments_df = load.read(DEPARTMENTS).selectExpr("id AS department_id")
    hires_df = records_df.filter(f"table_name = '{HIRES.name}'").select(*HELD.columns)
    pending_df = hires_df.join(
        departments_df, "department_id", "left_anti"
    ).unionByName(load.read(HELD))
    deadline = (
        f"unix_micros(received_at) + {hold_hours * SECONDS_PER_HOUR * 1_000_000:d}"
    )
    status = f"""CASE WHEN posted_at <= received_at THEN 'ready'
                      WHEN unix_micros(posted_at) <= {deadline} THEN 'released'
                      WHEN {watermark} > {deadline} THEN 'expired' END"""
    released_at = "IF(status = 'released', posted_at, NULL) AS released_at"
    classified_df = materialize(
        pending_df.join(load.read(POSTINGS), "department_id", "left")
        .withColumn("status", F.expr(status))
        .selectExpr(*HELD.columns, "status", released_at)
    )
    load.replace(HELD, classified_df.filter("status IS NULL").select(*HELD.columns))
    load.append(CLEARED, classified_df.filter("status IN ('ready', 'released')"))
    load.append(QUARANTINE, classified_df.filter("status = 'expired'"))


def stream_held_hires(
    requests: DataFrame, sink: StreamSink, hold_hours: int = 24
) -> StreamingQuery:
    """Track hires in a request stream whose department is not in the store.

    A hire is written to ``CLEARED`` as ``ready`` if its department was already posted, or as
    ``released`` if it is posted within ``hold_hours``. Pending hires are buffered in ``HELD`` and
    moved to ``QUARANTINE`` as ``expired`` once the hold period has passed.
    """
    return sink.start(
        requests, lambda load, batch_df: _hold_batch(load, batch_df, hold_hours)
    )


def expire_held_hires(store: Store) -> None:
    """Quarantine all pending hires once the stream has stopped permanently."""
    with store.load() as load:
        expired_df = load.read(HELD).selectExpr(
            "*", "'expired' AS status", "CAST(NULL AS TIMESTAMP) AS released_at"
        )
        load.append(QUARANTINE, expired_df)
        load.forget(HELD)
