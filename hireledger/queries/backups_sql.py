"""DuckDB SQL equivalents of the queries in ``queries.backups``."""

from itertools import product

from hireledger.queries.feed_sql import FEED_STEP
from hireledger.queries.terms_sql import (
    HIRE_COLUMNS,
    cast_ids_to_text,
    union_catalogs,
    validation_cte,
    differing,
    insert_outcome_cte,
    build_query,
)


def _restore_impact_sql(
    restore_departments: bool, restore_jobs: bool, restore_hires: bool
) -> str:
    return f"""
    SELECT {restore_departments} AS restore_departments, {restore_jobs} AS restore_jobs,
           {restore_hires} AS restore_hires, count(*) AS hires,
           count(*) - count(d.id) AS no_department, count(*) - count(j.id) AS no_job,
           count(*) FILTER (d.id IS NULL OR j.id IS NULL) AS orphans
    FROM {"hire_backup" if restore_hires else "hired_employees"}
    LEFT JOIN {"department_backup" if restore_departments else "departments"} d
        ON d.id = department_id
    LEFT JOIN {"job_backup" if restore_jobs else "jobs"} j ON j.id = job_id"""


BACKUP_TABLES = f"""
    SELECT 'hired_employees' AS table_name, {HIRE_COLUMNS} FROM hired_employees
    UNION ALL SELECT 'departments', id, department, NULL, NULL, NULL FROM departments
    UNION ALL SELECT 'jobs', id, job, NULL, NULL, NULL FROM jobs"""

RESTORE_HIRES = f"SELECT {HIRE_COLUMNS} FROM hire_backup"

RESTORE_CATALOGS = union_catalogs(
    """SELECT '{table}' AS table_name, id, {label} AS name,
        (SELECT count(*) FROM hired_employees WHERE {label}_id = b.id) AS hires
    FROM {label}_backup b"""
)

RECOVER_FROM_BACKUP = build_query(
    FEED_STEP,
    validation_cte("checks", "feed", "department_backup", "job_backup"),
    insert_outcome_cte("verdicts", "checks", "seq", "hire_backup"),
    select=f"""
    SELECT {HIRE_COLUMNS}, seq FROM verdicts WHERE outcome = 'stored'
    UNION ALL SELECT {HIRE_COLUMNS}, NULL FROM hire_backup""",
)

RESTORE_MISSING_HIRES = build_query(
    "lost AS (FROM hire_backup WHERE id NOT IN (SELECT id FROM hired_employees))",
    validation_cte("checks", cast_ids_to_text("lost")),
    select=f"SELECT {HIRE_COLUMNS}, fault IS NULL AS restored, fault AS reason FROM checks",
)

BACKUP_DIFF = f"""
    SELECT id, CASE WHEN b.id IS NULL THEN 'added' WHEN h.id IS NULL THEN 'removed'
                    ELSE 'changed' END AS change,
           nullif({differing("h", "b")}, '') AS differing
    FROM hired_employees h FULL JOIN hire_backup b USING (id)
    WHERE change != 'changed' OR differing IS NOT NULL"""

RESTORE_IMPACT = " UNION ALL ".join(
    _restore_impact_sql(*flags) for flags in product((False, True), repeat=3)
)

BACKUP_INT_RANGE_CHECK = """
    SELECT * FROM (
        SELECT 'departments' AS table_name, id, 'id' AS column_name, id AS bad_value
        FROM departments
        UNION ALL SELECT 'jobs', id, 'id', id FROM jobs
        UNION ALL SELECT 'hired_employees', id, unnest(['id', 'department_id', 'job_id']),
                         unnest([id, department_id, job_id]) FROM hired_employees)
    WHERE TRY_CAST(bad_value AS INT) IS NULL"""
