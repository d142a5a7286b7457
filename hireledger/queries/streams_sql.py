"""DuckDB SQL for the final results of ``queries.streams``, computed without micro-batches."""

from hireledger.queries.exports_sql import VALIDATED_EXPORT_CTES
from hireledger.queries.feed_sql import ACCEPTED_STEPS, INGEST_HIRE_FEED, VERDICT_STEPS
from hireledger.queries.requests_sql import CATALOG_CTES, VALIDATION_CTES, SERVICE_CTES
from hireledger.queries.terms_sql import (
    HIRE_COLUMNS,
    above_average_sql,
    union_catalogs,
    insert_outcome_cte,
    quarter_report_sql,
    build_query,
    hire_time_cte,
    utc,
)

_ALL_HIRES = hire_time_cte(
    "hires",
    f"(SELECT {HIRE_COLUMNS} FROM accepted UNION ALL SELECT {HIRE_COLUMNS} FROM hired_employees)",
)

STREAM_INGEST_HIRES = INGEST_HIRE_FEED
STREAM_RESTART_RECOVERY = build_query(
    *VERDICT_STEPS, select="SELECT seq, outcome FROM verdicts"
)
STREAM_HIRES_BY_QUARTER = build_query(
    *ACCEPTED_STEPS, _ALL_HIRES, select=quarter_report_sql("hires")
)
STREAM_DEPARTMENTS_ABOVE_AVERAGE = build_query(
    *ACCEPTED_STEPS, _ALL_HIRES, select=above_average_sql("hires")
)

STREAM_DAILY_HIRES = build_query(
    *ACCEPTED_STEPS,
    select="""
    SELECT t::DATE AS hire_day, count(*) FILTER (received_at <= t + INTERVAL 30 DAY) AS on_time,
           count(*) FILTER (received_at > t + INTERVAL 30 DAY) AS late
    FROM accepted WHERE t IS NOT NULL GROUP BY 1""",
)

STREAM_REJECT_RATE = build_query(
    *VERDICT_STEPS,
    select="""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS record_count,
           count(fault) AS invalid, count(fault) / count(*) AS invalid_share
    FROM checks GROUP BY 1""",
)

STREAM_INGEST_CATALOGS = build_query(
    *CATALOG_CTES,
    select=union_catalogs(
        """SELECT '{table}' AS table_name, id, {label} AS name, request_id
        FROM {label}_grown WHERE request_id IS NOT NULL"""
    ),
)

STREAM_INGEST_REQUESTS = build_query(
    *SERVICE_CTES,
    select="""
    SELECT h.id, name, datetime, department_id, d.department, job_id, j.job, h.request_id
    FROM hire_verdicts h
    JOIN department_grown d ON d.id = department_id JOIN job_grown j ON j.id = job_id
    WHERE outcome = 'stored'""",
)

STREAM_LOAD_CSV_FILES = build_query(
    *VALIDATED_EXPORT_CTES,
    insert_outcome_cte("verdicts", "hire_checks", "file_name, line_no"),
    select="""
    SELECT file_name, count(*) - count(reason) AS inserted,
           count(reason) - count(fault) AS duplicate, count(fault) AS invalid
    FROM verdicts GROUP BY file_name""",
)

STREAM_HELD_HIRES = build_query(
    *VALIDATION_CTES,
    f"""postings AS (
        SELECT id AS department_id, min({utc("received_at")}) AS posted_at
        FROM records WHERE target = 'departments' GROUP BY id)""",
    select=f"""
    SELECT request_id, record_index, department_id,
           CASE WHEN posted_at <= {utc("received_at")} THEN 'ready'
                WHEN posted_at <= {utc("received_at")} + INTERVAL 24 HOUR THEN 'released'
                ELSE 'expired' END AS status,
           CASE WHEN status = 'released' THEN posted_at END AS released_at
    FROM hire_records LEFT JOIN postings USING (department_id)
    WHERE department_id NOT IN (SELECT id FROM departments)""",
)
