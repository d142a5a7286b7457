"""DuckDB SQL equivalents of the queries in ``queries.reports``."""

from hireledger.queries.terms_sql import (
    HIRE_COLUMNS,
    YEAR,
    above_average_sql,
    department_counts_sql,
    quarter_report_sql,
    build_query,
    hire_time_cte,
)

_HIRES = hire_time_cte("hires", "hired_employees")
_LOCAL_HIRES = hire_time_cte("hires", "hired_employees", local=True)
_PAIRS = f"pairs AS (SELECT *, q1 + q2 + q3 + q4 AS hired FROM ({quarter_report_sql('hires')}))"

HIRES_BY_QUARTER = build_query(_HIRES, select=quarter_report_sql("hires"))
HIRES_BY_QUARTER_PUBLISHED = HIRES_BY_QUARTER
HIRES_BY_QUARTER_LOCAL = build_query(_LOCAL_HIRES, select=quarter_report_sql("hires"))
DEPARTMENT_HIRE_COUNTS = build_query(_HIRES, select=department_counts_sql("hires"))
DEPARTMENTS_ABOVE_AVERAGE = build_query(_HIRES, select=above_average_sql("hires"))
DEPARTMENTS_ABOVE_AVERAGE_LOCAL = build_query(
    _LOCAL_HIRES, select=above_average_sql("hires")
)

HIRES_BY_QUARTER_ALL_YEARS = build_query(
    _HIRES,
    select="""
    SELECT year(t)::INT AS hire_year, department, job,
           count(*) FILTER (quarter(t) = 1) AS q1, count(*) FILTER (quarter(t) = 2) AS q2,
           count(*) FILTER (quarter(t) = 3) AS q3, count(*) FILTER (quarter(t) = 4) AS q4
    FROM hires JOIN departments d ON d.id = department_id JOIN jobs j ON j.id = job_id
    WHERE t IS NOT NULL GROUP BY ALL""",
)

HIRING_TOTALS = build_query(
    _HIRES,
    _PAIRS,
    select="""
    SELECT ['pair', 'department', 'job', 'all'][grouping(department, job) + 1] AS level,
           department, job,
           coalesce(sum(q1), 0)::BIGINT AS q1, coalesce(sum(q2), 0)::BIGINT AS q2,
           coalesce(sum(q3), 0)::BIGINT AS q3, coalesce(sum(q4), 0)::BIGINT AS q4,
           coalesce(sum(hired), 0)::BIGINT AS total
    FROM pairs GROUP BY CUBE (department, job)""",
)

TOP_JOBS_PER_DEPARTMENT = build_query(
    _HIRES,
    _PAIRS,
    select="""
    SELECT department, job, hired,
           (row_number() OVER (PARTITION BY department ORDER BY hired DESC, job))::INT AS job_rank,
           hired / sum(hired) OVER (PARTITION BY department) AS share
    FROM pairs QUALIFY job_rank <= 3""",
)

ABOVE_AVERAGE_BY_YEAR = build_query(
    _HIRES,
    """listed AS (
        SELECT year(t)::INT AS hire_year, d.id, department, count(*) AS hired,
               sum(count(*)) OVER (PARTITION BY hire_year)
                   / (SELECT count(*) FROM departments) AS average
        FROM hires JOIN departments d ON d.id = department_id
        WHERE t IS NOT NULL GROUP BY 1, 2, 3 QUALIFY hired > average)""",
    """runs AS (
        SELECT *, hire_year - row_number() OVER (PARTITION BY id ORDER BY hire_year) AS run
        FROM listed)""",
    select="""
    SELECT * EXCLUDE (run),
           (row_number() OVER (PARTITION BY id, run ORDER BY hire_year))::INT AS streak
    FROM runs""",
)

MONTHLY_HIRING_TREND = build_query(
    _HIRES,
    f"""months AS (
        SELECT d.id AS department_id, m::INT AS hire_month, count(h.id) AS hired
        FROM (SELECT id, unnest(range(-1, 13)) AS m FROM departments) d
        LEFT JOIN hires h ON h.department_id = d.id AND (year(t) - {YEAR}) * 12 + month(t) = m
        GROUP BY ALL)""",
    select="""
    SELECT *, (sum(if(hire_month > 0, hired, 0)) OVER by_month)::BIGINT AS year_to_date,
           sum(hired) OVER (by_month ROWS 2 PRECEDING) / 3 AS three_month_average
    FROM months WINDOW by_month AS (PARTITION BY department_id ORDER BY hire_month)
    QUALIFY hire_month > 0""",
)

YEAR_OVER_YEAR_HIRES = build_query(
    _HIRES,
    select=f"""
    SELECT d.id AS department_id, q::INT AS hire_quarter,
           count(*) FILTER (year(t) = {YEAR}) AS hired,
           count(*) FILTER (year(t) = {YEAR - 1}) AS hired_before,
           (hired - hired_before) / nullif(hired_before, 0) AS growth
    FROM (SELECT id, unnest(range(1, 5)) AS q FROM departments) d
    LEFT JOIN hires h ON h.department_id = d.id AND quarter(t) = q
    GROUP BY 1, 2""",
)

PUBLISH_HIRES_BY_YEAR = build_query(
    _HIRES,
    select=f"SELECT {HIRE_COLUMNS}, t AS hired_at, year(t)::INT AS hire_year FROM hires",
)

REFRESH_QUARTER_REPORT = build_query(
    _HIRES,
    hire_time_cte("saved_hires", "hire_backup"),
    f"fresh AS ({quarter_report_sql('hires')})",
    f"saved AS ({quarter_report_sql('saved_hires')})",
    select="""
    SELECT department, job, coalesce(f.q1, 0) AS q1, coalesce(f.q2, 0) AS q2,
           coalesce(f.q3, 0) AS q3, coalesce(f.q4, 0) AS q4,
           coalesce(f.q1 + f.q2 + f.q3 + f.q4, 0) - coalesce(s.q1 + s.q2 + s.q3 + s.q4, 0) AS delta,
           [f.q1, f.q2, f.q3, f.q4] IS DISTINCT FROM [s.q1, s.q2, s.q3, s.q4] AS changed
    FROM fresh f FULL JOIN saved s USING (department, job)""",
)
