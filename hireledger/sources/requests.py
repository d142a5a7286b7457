"""Validate the structure of JSON batch requests and extract their typed records.

Each request is validated using only its own row, so validation requires no shuffle.
"""

from collections.abc import Callable
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.json_text import (
    exceeds_parser_limits,
    json_string,
    json_to_integer,
    long_number_literal,
    with_parsed_json,
)
from hireledger.functions.rules import let
from hireledger.schemas import STORED_TABLES, Table

MAX_RECORDS = 1000
OK, UNKNOWN_TARGET = "ok", "unknown target"

# Every record has the columns of all three tables; columns outside its target table are null.
RECORD_TYPES = {
    name: data_type
    for table in STORED_TABLES
    for name, data_type in table.types.items()
}
ERRORS_TYPE = "array<struct<record_index:int,reason:string>>"


def _elements(table: Table) -> Column:
    """Extract the elements of ``records`` as structs of variants, with null for missing keys."""
    fields_ddl = ", ".join(f"{name}: variant" for name in table.columns)
    return F.try_variant_get("document", "$.records", f"array<struct<{fields_ddl}>>")


def _value(field: Column, data_type: str) -> Column:
    """Convert a record's ``field`` to ``data_type``, or null if the value is invalid."""
    return (
        json_to_integer(field)
        if data_type == "bigint"
        else let(json_string(field), _null_if_empty)
    )


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _typed_records(table: Table) -> Column:
    """Parse the elements of ``records`` into typed structs, with null for each invalid record."""
    table_types = table.types

    def parse_record(element: Column) -> Column:
        values = {
            name: (
                _value(element[name], data_type)
                if name in table_types
                else F.lit(None).cast(data_type)
            )
            for name, data_type in RECORD_TYPES.items()
        }
        return let(
            F.struct(*(value.alias(name) for name, value in values.items())),
            null_if_incomplete,
        )

    def null_if_incomplete(record: Column) -> Column:
        return F.when(
            reduce(and_, (record[name].isNotNull() for name in table_types)), record
        )

    return F.transform(_elements(table), parse_record)


def _record_errors(table: Table) -> Column:
    """Return all validation errors in ``records``, ordered by record index and then by column."""

    def get_field_errors(fields: Column) -> Column:
        reasons = (
            F.when(fields[name].isNull(), f"missing {name}").when(
                _value(fields[name], data_type).isNull(), f"invalid {name}"
            )
            for name, data_type in table.types.items()
        )
        return F.when(fields.isNull(), F.lit(["not an object"])).otherwise(
            F.array(*reasons)
        )

    def get_element_errors(element: Column, index: Column) -> Column:
        fields = F.when(
            long_number_literal(element).isNull(),
            element.try_cast("map<string, variant>"),
        )
        reasons = F.filter(
            let(fields, get_field_errors), lambda reason: reason.isNotNull()
        )
        return F.transform(reasons, lambda reason: F.struct(index, reason))

    elements = F.try_variant_get("document", "$.records", "array<variant>")
    return F.flatten(F.transform(elements, get_element_errors)).cast(ERRORS_TYPE)


@cache
def _dispatch_by_target(build_column: Callable[[Table], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("target") == table.name, build_column(table))
            for table in STORED_TABLES
        )
    )


def validate_requests(
    requests: DataFrame, max_records: int = MAX_RECORDS, explain: bool = False
) -> DataFrame:
    """Replace ``body`` with ``verdict``, ``record_count``, ``bad_records`` and typed ``records``.

    The verdict is ``ok`` only for 1 to ``max_records`` records that each contain every column of
    the target with the correct type. One invalid record rejects the whole request; with
    ``explain``, ``faults`` lists each invalid record and field. A body that may be valid JSON but
    exceeds the depth or length limits of Spark's parser is rejected as ``beyond limits``.
    """
    targets = ", ".join(f"'{table.name}'" for table in STORED_TABLES)
    verdict = f"""
        CASE WHEN target NOT IN ({targets}) THEN '{UNKNOWN_TARGET}'
             WHEN document IS NULL
                 THEN IF({exceeds_parser_limits("body")}, 'beyond limits', 'not json')
             WHEN records IS NULL THEN 'no records'
             WHEN record_count = 0 THEN 'empty batch'
             WHEN record_count > {max_records:d} THEN 'too many records'
             WHEN bad_records > 0 THEN 'bad record'
             ELSE '{OK}' END"""
    counts = {
        "record_count": F.expr("array_size(records)"),
        "bad_records": F.expr("array_size(filter(records, record -> record IS NULL))"),
    }
    validated = (
        with_parsed_json(requests, "body")
        .withColumn("records", _dispatch_by_target(_typed_records))
        .withColumns(counts)
        .withColumn("verdict", F.expr(verdict))
    )
    if explain:
        errors = F.when(
            F.col("verdict") == "bad record", _dispatch_by_target(_record_errors)
        )
        validated = validated.withColumn("faults", errors)
    return validated.drop("body", "document")


def explode_records(validated: DataFrame) -> DataFrame:
    """Explode valid requests into one row per record, with ``table_name`` and ``record_index``.

    A rejected request produces one row with only request-level columns and a null ``table_name``.
    """
    explode_expr = f"posexplode_outer(IF(verdict = '{OK}', records, NULL)) AS (record_index, record)"
    return validated.selectExpr(
        "* EXCEPT (records, record_count, bad_records)", explode_expr
    ).selectExpr(
        "* EXCEPT (target, record)",
        "IF(record IS NULL, NULL, target) AS table_name",
        "record.*",
    )


def extract_table_records(
    requests: DataFrame, table: Table, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Return the typed records of the valid requests that target ``table``."""
    validated = validate_requests(
        requests.filter(F.col("target") == table.name), max_records
    )
    records = explode_records(validated).filter("record_index IS NOT NULL")
    return records.select("request_id", "record_index", *table.columns)
