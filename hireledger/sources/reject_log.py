"""Read and parse a JSON Lines reject log, including malformed lines."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.functions.datetimes import hire_time
from hireledger.functions.json_text import (
    json_string,
    long_number_literal,
    with_parsed_json,
)
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.schemas import HIRES
from hireledger.sources.text_files import (
    read_physical_lines,
    parse_line_records,
    strip_byte_order_marks,
)


def read_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read log files, such as those in ``Store.log_folders``, as ``line_no, line`` in path order."""
    records = parse_line_records(read_physical_lines(spark.read, path))
    return strip_byte_order_marks(records).select("line_no", "line")


def _variant_to_struct(column: str, field_names: Sequence[str]) -> Column:
    """Cast the variant ``column`` to a struct of ``field_names``, or null if it is not an object."""
    fields_ddl = ", ".join(f"{name}: variant" for name in field_names)
    return F.col(column).try_cast(f"struct<{fields_ddl}>")


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``table_name``, ``reason``, the variant ``record`` and ``readable``.

    A line is readable if it is a JSON object with a timestamp, a table and a reason.
    """
    entry = _variant_to_struct("document", ("timestamp", "table", "record", "reason"))
    parsed_entries = with_pushdown_barrier(
        with_pushdown_barrier(with_parsed_json(lines, "line"), entry=entry),
        timestamp=json_string("entry.timestamp"),
        table_name=json_string("entry.table"),
        reason=json_string("entry.reason"),
    )
    return with_pushdown_barrier(
        parsed_entries, logged_at=hire_time("timestamp")
    ).selectExpr(
        "* EXCEPT (document, entry, timestamp)",
        "entry.record AS record",
        "logged_at IS NOT NULL AND table_name IS NOT NULL AND reason IS NOT NULL AS readable",
    )


@cache
def _field_text(position: int, name: str) -> Column:
    """Extract a field as text by position or name; null unless it is a string or integer literal."""
    field = F.expr(f"coalesce(get(by_position, {position}), by_name.{name})")
    direct_cast = F.when(
        F.schema_of_variant(field).isin("STRING", "BIGINT"), field.cast("string")
    )
    return direct_cast.otherwise(
        F.regexp_substr(long_number_literal(field), F.lit(r"\A-?\d++\z"))
    )


def parse_logged_hires(lines: DataFrame) -> DataFrame:
    """Parse readable hire entries into ``line_no, logged_at, logged_reason, record`` and hire fields."""
    entries = with_pushdown_barrier(
        parse_log_entries(lines).filter(f"readable AND table_name = '{HIRES.name}'"),
        by_position=F.col("record").try_cast("array<variant>"),
        by_name=_variant_to_struct("record", HIRES.columns),
    )
    fields = (
        _field_text(position, name).alias(name)
        for position, name in enumerate(HIRES.columns)
    )
    reason = F.col("reason").alias("logged_reason")
    return entries.select("line_no", "logged_at", reason, "record", *fields)
