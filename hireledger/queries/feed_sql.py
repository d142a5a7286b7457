"""DuckDB SQL equivalents of the queries in ``queries.feed``."""

from hireledger.queries.terms_sql import (
    HIRE_COLUMNS,
    HIRE_FIELDS,
    blank,
    validation_cte,
    differing,
    hire_time,
    parse_integer_sql,
    is_iso_datetime_sql,
    insert_outcome_cte,
    build_query,
    hire_time_cte,
    utc,
    wall_time,
)

FEED_STEP = f"""feed AS (
    SELECT seq, batch_id, {utc("received_at")} AS received_at, {HIRE_COLUMNS}, count(*) AS copies
    FROM hire_feed GROUP BY ALL)"""
VERDICT_STEPS = (
    FEED_STEP,
    validation_cte("checks", "feed"),
    insert_outcome_cte("verdicts", "checks", "seq"),
)
ACCEPTED_STEPS = (
    *VERDICT_STEPS,
    hire_time_cte("accepted", "verdicts WHERE outcome = 'stored'"),
)

_VALUES = " UNION ALL ".join(
    f"SELECT seq, received_at, '{name}' AS field, {name} AS raw_value FROM feed"
    for name in HIRE_FIELDS
)
_FIELD_STEPS = (
    FEED_STEP,
    f"""fields AS (
        SELECT *, {parse_integer_sql("raw_value")} AS number, CASE
            WHEN {blank("raw_value")} THEN 'blank'
            WHEN field LIKE '%id' AND number IS NULL THEN 'not integer'
            WHEN field = 'datetime' AND NOT {is_iso_datetime_sql("raw_value")} THEN 'not iso'
            WHEN field = 'department_id' AND number NOT IN (SELECT id FROM departments)
              OR field = 'job_id' AND number NOT IN (SELECT id FROM jobs) THEN 'unknown'
            END AS fault
        FROM ({_VALUES}))""",
)

VALIDATE_HIRES = build_query(
    *VERDICT_STEPS,
    select="SELECT seq, reason IS NULL AS accepted, coalesce(reason, '') AS reason FROM verdicts",
)

INGEST_HIRE_FEED = build_query(
    *ACCEPTED_STEPS, select=f"SELECT {HIRE_COLUMNS}, seq FROM accepted"
)

HIRE_FIELD_FAULTS = build_query(
    *_FIELD_STEPS,
    select="SELECT seq, field, fault, raw_value FROM fields WHERE fault IS NOT NULL",
)

PARSE_HIRE_DATETIMES = build_query(
    FEED_STEP,
    select=f"""
    SELECT seq, {is_iso_datetime_sql("datetime")} AS is_iso,
           strftime({hire_time("datetime")}, '%Y-%m-%d %H:%M:%S') AS utc_time,
           strftime({wall_time("datetime")}, '%Y-%m-%d %H:%M:%S') AS wall_time
    FROM feed""",
)

UNKNOWN_REFERENCES = build_query(
    *_FIELD_STEPS,
    select="""
    SELECT field, number AS missing_id, count(*) AS record_count,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM fields WHERE fault = 'unknown' GROUP BY ALL""",
)

EXISTING_ID_CONFLICTS = build_query(
    *VERDICT_STEPS,
    select=f"""
    SELECT seq, id, if({differing("c", "h")} = '', 'resend', 'conflict') AS kind,
           {differing("c", "h")} AS differing
    FROM checks c JOIN hired_employees h USING (id) WHERE fault IS NULL""",
)

REPEATED_FEED_IDS = build_query(
    *VERDICT_STEPS,
    select="""
    SELECT id, min(seq) AS first_seq, count(*) AS record_count,
           count(DISTINCT batch_id) AS batch_count,
           count(DISTINCT (name, datetime, department_id, job_id)) AS versions
    FROM checks WHERE fault IS NULL GROUP BY id HAVING count(*) > 1""",
)

FEED_BATCH_COUNTERS = build_query(
    *VERDICT_STEPS,
    select="""
    SELECT batch_id, count(*) - count(reason) AS inserted, count(fault) AS invalid,
           count(reason) - count(fault) AS duplicate, count(reason) AS rejected,
           sum(copies - 1)::BIGINT AS redelivered
    FROM verdicts GROUP BY batch_id""",
)

HIGH_REJECT_BATCHES = build_query(
    *VERDICT_STEPS,
    """batches AS (
        SELECT batch_id, count(*) AS n, count(fault) AS k,
               sum(count(fault)) OVER () / sum(count(*)) OVER () AS p
        FROM checks GROUP BY batch_id)""",
    select="""
    SELECT batch_id, n AS record_count, k AS invalid,
           (k - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS z_score
    FROM batches WHERE k >= 2 AND z_score > 3""",
)

LATE_HIRES_BY_QUARTER = build_query(
    *ACCEPTED_STEPS,
    select="""
    SELECT year(t)::INT AS hire_year, quarter(t)::INT AS hire_quarter, count(*) AS hired,
           count(*) FILTER (received_at >= date_trunc('quarter', t) + INTERVAL 3 MONTH) AS late,
           max(received_at) AS last_received
    FROM accepted WHERE t IS NOT NULL GROUP BY 1, 2""",
)

PROFILE_FEED_FIELDS = build_query(
    *_FIELD_STEPS,
    select=f"""
    SELECT field, count(seq) - count(raw_value) AS null_count,
           count(raw_value) FILTER (fault = 'blank') AS blank_count,
           count(seq) FILTER (fault LIKE 'not %') AS malformed_count,
           count(seq) FILTER (coalesce(fault, 'unknown') = 'unknown') AS ok_count,
           count(DISTINCT raw_value) AS distinct_count, max(length(raw_value))::INT AS max_length
    FROM (SELECT unnest({HIRE_FIELDS}) AS field) LEFT JOIN fields USING (field) GROUP BY field""",
)
