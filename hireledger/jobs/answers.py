"""Build the response to each request: a status, record counts and optional error details."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.frames import union_all
from hireledger.schemas import Table, get_table
from hireledger.sources.requests import RECORD_TYPES, UNKNOWN_TARGET
from hireledger.storage.store import Applied

# HTTP status codes for an accepted request, an unknown target and a malformed body.
CREATED, NOT_FOUND, UNPROCESSABLE = 201, 404, 422

_RECORD_SCHEMA = (
    f"struct<{','.join(f'{name}:{dtype}' for name, dtype in RECORD_TYPES.items())}>"
)
_ERRORS_SCHEMA = (
    f"array<struct<record_index:int,reason:string,record:{_RECORD_SCHEMA}>>"
)

RESPONSES = Table(
    "responses", "request_id bigint, status int, inserted bigint, rejected bigint"
)
# The same table with an `errors` column, which is null for requests processed without `explain`.
RESPONSES_WITH_ERRORS = Table(
    RESPONSES.name, f"{RESPONSES.schema}, errors {_ERRORS_SCHEMA}"
)


def _build_error_responses(records: DataFrame, explain: bool) -> DataFrame:
    is_unknown_target = f"verdict = '{UNKNOWN_TARGET}'"
    errors_expr = f"""CASE WHEN {is_unknown_target} THEN CAST(array() AS {_ERRORS_SCHEMA})
        WHEN faults IS NULL THEN CAST(array((NULL, 'invalid body', NULL)) AS {_ERRORS_SCHEMA})
        ELSE CAST(transform(faults, fault -> (fault.record_index, fault.reason, NULL)) AS {_ERRORS_SCHEMA})
        END AS errors"""
    return records.filter("table_name IS NULL").selectExpr(
        "request_id",
        f"IF({is_unknown_target}, {NOT_FOUND}, {UNPROCESSABLE}) AS status",
        "0L AS inserted",
        "0L AS rejected",
        *[errors_expr] * explain,
    )


def _record_outcomes(table: Table, result: Applied) -> DataFrame:
    fields = ", ".join(
        name if name in table.columns else "NULL" for name in RECORD_TYPES
    )
    error_struct = (
        f"struct(record_index, reason, CAST(({fields}) AS {_RECORD_SCHEMA}) AS record)"
    )
    error_expr = f"IF(stored, NULL, {error_struct}) AS error"
    return result.verdicts.selectExpr("request_id", "stored", error_expr)


def answers(
    records: DataFrame, results: Mapping[str, Applied], explain: bool
) -> DataFrame:
    """Return one ``RESPONSES`` row per request, or ``RESPONSES_WITH_ERRORS`` if ``explain`` is set.

    ``records`` holds the exploded requests, and ``results`` their outcomes by table name. The error
    count of an accepted request is bounded by the record limit enforced during request validation.
    """
    error_responses = _build_error_responses(records, explain)
    if not results:
        return error_responses
    outcomes = union_all(
        *(_record_outcomes(get_table(name), result) for name, result in results.items())
    )
    success_responses = outcomes.groupBy("request_id").agg(
        F.lit(CREATED).alias("status"),
        F.expr("count_if(stored) AS inserted"),
        F.expr("count_if(NOT stored) AS rejected"),
        *[F.expr("sort_array(collect_list(error)) AS errors")] * explain,
    )
    return error_responses.unionByName(success_responses)
