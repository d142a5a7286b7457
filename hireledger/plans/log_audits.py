"""Reject log audits: which validation rules fail, and which rejected hires were never loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.datetimes import utc_month
from hireledger.functions.rules import column_rule, with_pushdown_barrier
from hireledger.functions.text import integer_value
from hireledger.sources.reject_log import parse_log_entries, parse_logged_hires


@column_rule
def rule_of(reason: Column) -> Column:
    """Strip the offending value from a reject reason so that rejects can be grouped by rule."""
    stripped = F.regexp_replace(reason, r"""(?s): ['"].*""", "")
    return F.regexp_replace(
        stripped, r"\A(department_id|job_id) -?\d+(?= does not exist\z)", "$1"
    )


def reject_reasons_by_month(lines: DataFrame) -> DataFrame:
    """Count log lines by month, table and rule. Malformed lines count as ``unreadable``."""
    keys = {
        "log_month": utc_month("logged_at"),
        "table_name": F.col("table_name"),
        "rule": rule_of("reason"),
    }
    group_cols = (
        F.when(F.col("readable"), key).otherwise("unreadable").alias(name)
        for name, key in keys.items()
    )
    return (
        parse_log_entries(lines)
        .groupBy(*group_cols)
        .agg(F.expr("count(*) AS line_count"))
    )


def unresolved_rejects(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the hire ids that were rejected at least once and are still not stored."""
    attempts = with_pushdown_barrier(
        parse_logged_hires(lines), id_value=integer_value("id")
    )
    return (
        attempts.filter("id_value IS NOT NULL")
        .groupBy(F.expr("id_value AS id"))
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("min(logged_at) AS first_logged"),
            F.expr("max(logged_at) AS last_logged"),
            F.expr("max_by(logged_reason, line_no) AS last_reason"),
        )
        .join(stored.select("id"), "id", "left_anti")
    )
