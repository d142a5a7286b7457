"""DuckDB SQL equivalents of the queries in ``queries.audits``."""

from hireledger.queries.terms_sql import (
    HIRE_FIELDS,
    YEAR,
    union_catalogs,
    validation_cte,
    folded,
    hire_time,
    parse_integer_sql,
    insert_outcome_cte,
    build_query,
    hire_time_cte,
    wall_time,
)


def _json_string_field(key: str) -> str:
    return f"CASE WHEN json_type(entry, '$.{key}') = 'VARCHAR' THEN entry ->> '$.{key}' END"


def _logged_field(index: int, name: str) -> str:
    value = f"coalesce(entry -> '$.record[{index}]', entry -> '$.record.{name}')"
    is_string_or_int = (
        rf"json_type({value}) = 'VARCHAR' OR regexp_full_match({value}, '-?\d+')"
    )
    return f"CASE WHEN {is_string_or_int} THEN {value} ->> '$' END AS {name}"


_HIRES_CTE = hire_time_cte("hires", "hired_employees")
_PEOPLE_CTE = f"""people AS (
    SELECT *, {folded("name")} AS person FROM hires WHERE t IS NOT NULL AND person != '')"""
_LOG_CTES = (
    "documents AS (SELECT line_no, if(json_valid(line), line, NULL) AS entry FROM reject_log)",
    f"""members AS (
        SELECT *, {_json_string_field("timestamp")} AS stamp, {_json_string_field("table")} AS table_name,
               {_json_string_field("reason")} AS logged_reason FROM documents)""",
    f"""entries AS (
        SELECT *, {hire_time("stamp")} AS t FROM members
        WHERE t IS NOT NULL AND table_name IS NOT NULL AND logged_reason IS NOT NULL)""",
    f"""logged AS (
        SELECT line_no, t, logged_reason,
               {", ".join(_logged_field(index, name) for index, name in enumerate(HIRE_FIELDS))}
        FROM entries WHERE table_name = 'hired_employees')""",
)

ORPHAN_HIRES = """
    SELECT h.id, department_id, job_id,
           CASE WHEN d.id IS NOT NULL THEN 'job' WHEN j.id IS NOT NULL THEN 'department'
                ELSE 'both' END AS missing,
           department_id IN (SELECT id FROM departments UNION SELECT id FROM department_backup)
               AND job_id IN (SELECT id FROM jobs UNION SELECT id FROM job_backup) AS recoverable
    FROM hired_employees h
    LEFT JOIN departments d ON d.id = department_id LEFT JOIN jobs j ON j.id = job_id
    WHERE d.id IS NULL OR j.id IS NULL"""

REPORT_COVERAGE = build_query(
    _HIRES_CTE,
    f"""classed AS (
        SELECT department_id, CASE WHEN t IS NULL THEN 1 WHEN year(t) != {YEAR} THEN 2
            WHEN department_id NOT IN (SELECT id FROM departments) THEN 3
            WHEN job_id NOT IN (SELECT id FROM jobs) THEN 4 ELSE 5 END AS class
        FROM hires)""",
    select="""
    SELECT department_id, count(*) FILTER (class = 1) AS no_time,
           count(*) FILTER (class = 2) AS other_year, count(*) FILTER (class = 3) AS no_department,
           count(*) FILTER (class = 4) AS no_job, count(*) FILTER (class = 5) AS counted
    FROM classed GROUP BY department_id""",
)

ZONE_SHIFTED_HIRES = build_query(
    _HIRES_CTE,
    select=f"""
    SELECT id, datetime, printf('%04d-Q%d', year(t), quarter(t)) AS utc_quarter,
           printf('%04d-Q%d', year(wall), quarter(wall)) AS local_quarter
    FROM (SELECT *, {wall_time("datetime")} AS wall FROM hires)
    WHERE utc_quarter != local_quarter""",
)

CATALOG_NAME_COLLISIONS = union_catalogs(
    f"""SELECT '{{table}}' AS table_name, id, {{label}} AS name, min(id) OVER alike AS group_id,
        count(*) OVER (PARTITION BY {{label}}) > 1 AS merged,
        (SELECT count(*) FROM hired_employees WHERE {{label}}_id = c.id) AS hires
    FROM {{table}} c WINDOW alike AS (PARTITION BY {folded("{label}")})
    QUALIFY count(*) OVER alike > 1"""
)

ID_GAPS = build_query(
    """gaps AS (
        SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM hired_employees
        QUALIFY next_id::HUGEINT - id > 1)""",
    select="""
    SELECT g.id + 1 AS first_missing, next_id - 1 AS last_missing, count(b.id) AS in_backup
    FROM gaps g LEFT JOIN hire_backup b ON b.id > g.id AND b.id < next_id GROUP BY 1, 2""",
)

DUPLICATE_HIRES = build_query(
    _HIRES_CTE,
    _PEOPLE_CTE,
    select="""
    SELECT id, min(id) OVER same AS first_id, count(*) OVER same AS group_size
    FROM people WINDOW same AS (PARTITION BY person, t) QUALIFY group_size > 1""",
)

REJECT_REASONS_BY_MONTH = build_query(
    *_LOG_CTES,
    select=r"""
    SELECT coalesce(strftime(t, '%Y-%m'), 'unreadable') AS log_month,
           coalesce(table_name, 'unreadable') AS table_name,
           coalesce(regexp_replace(regexp_split_to_array(logged_reason, ': [''"]')[1],
               '^(department_id|job_id) -?\d+ does not exist$', '\1 does not exist'),
               'unreadable') AS rule,
           count(*) AS line_count
    FROM reject_log LEFT JOIN entries USING (line_no) GROUP BY ALL""",
)

UNRESOLVED_REJECTS = build_query(
    *_LOG_CTES,
    select=f"""
    SELECT number AS id, count(*) AS attempts, min(t) AS first_logged, max(t) AS last_logged,
           arg_max(logged_reason, line_no) AS last_reason
    FROM (SELECT *, {parse_integer_sql("id")} AS number FROM logged)
    WHERE number IS NOT NULL AND number NOT IN (SELECT id FROM hired_employees) GROUP BY number""",
)

RETRY_LOGGED_REJECTS = build_query(
    *_LOG_CTES,
    validation_cte("checks", "logged"),
    insert_outcome_cte("verdicts", "checks", "line_no"),
    select="""
    SELECT line_no, reason IS NULL AS "stored", if(reason IS NULL, id, NULL) AS id, reason
    FROM verdicts""",
)
