"""DuckDB SQL equivalents of the queries in ``queries.exports``."""

from hireledger.queries.terms_sql import (
    HIRE_COLUMNS,
    HIRE_FIELDS,
    blank,
    union_catalogs,
    validation_cte,
    differing,
    parse_integer_sql,
    insert_outcome_cte,
    quarter_report_sql,
    split_lines_cte,
    build_query,
    hire_time_cte,
)


def _catalog_ctes(label: str) -> str:
    return f"""{split_lines_cte(f"{label}_fields", f"{label}_csv", ["id", "name"])},
    {label}_lines AS (
        SELECT line_no, fields, {parse_integer_sql("f.id")} AS id, name,
               CASE WHEN {blank("f.id")} OR {blank("name")} THEN 'missing id or {label} name'
                    WHEN {parse_integer_sql("f.id")} IS NULL THEN 'id is not a valid integer' END AS reason
        FROM {label}_fields f),
    {label}_loaded AS (
        SELECT id, name AS {label} FROM {label}_lines WHERE reason IS NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY id))"""


def _upsert_sql(table: str, label: str) -> str:
    return build_query(
        _catalog_ctes(label),
        select=f"""
        SELECT id, coalesce(n.{label}, o.{label}) AS {label},
               CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'kept'
                    WHEN n.{label} = o.{label} THEN 'unchanged' ELSE 'updated' END AS action
        FROM {table} o FULL JOIN {label}_loaded n USING (id)""",
    )


_LABELS = {"departments": "department", "jobs": "job", "hired_employees": "hire"}
_CATALOG_CTES = (_catalog_ctes("department"), _catalog_ctes("job"))
_HIRE_FIELDS_CTE = split_lines_cte("hire_fields", "hire_csv", HIRE_FIELDS)
_MIGRATION_CTES = (
    *_CATALOG_CTES,
    _HIRE_FIELDS_CTE,
    validation_cte("hire_checks", "hire_fields", "department_loaded", "job_loaded"),
    insert_outcome_cte("hire_lines", "hire_checks", "line_no", stored=None),
    "migrated AS (FROM hire_lines WHERE outcome = 'stored')",
)
VALIDATED_EXPORT_CTES = (_HIRE_FIELDS_CTE, validation_cte("hire_checks", "hire_fields"))

SCAN_HIRE_CSV = build_query(
    _HIRE_FIELDS_CTE,
    select=f"SELECT line_no, {HIRE_COLUMNS}, len(fields)::INT AS field_count FROM hire_fields",
)

SCAN_CATALOG_CSV = build_query(
    *_CATALOG_CTES,
    select=union_catalogs(
        """SELECT '{table}' AS table_name, line_no, id, name, len(fields)::INT AS field_count
        FROM {label}_fields"""
    ),
)

MIGRATE_HISTORY = build_query(
    *_MIGRATION_CTES,
    select="""
    SELECT h.id, name, datetime, department_id, department, job_id, job FROM migrated h
    JOIN department_loaded d ON d.id = department_id JOIN job_loaded j ON j.id = job_id""",
)

MIGRATE_CSV_FILES = MIGRATE_HISTORY

MIGRATION_COUNTS = build_query(
    *_MIGRATION_CTES,
    select=" UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) - count(reason) AS loaded,
            count(reason) AS rejected, count(DISTINCT id) FILTER (reason IS NULL) AS "stored"
        FROM {label}_lines""" for table, label in _LABELS.items()
    ),
)

MIGRATION_REJECT_LOG = build_query(
    *_MIGRATION_CTES,
    select="""
    SELECT table_name, line_no, fields AS record, reason FROM (
        SELECT 'departments' AS table_name, line_no, fields, reason FROM department_lines
        UNION ALL SELECT 'jobs', line_no, fields, reason FROM job_lines
        UNION ALL SELECT 'hired_employees', line_no, fields, reason FROM hire_lines)
    WHERE reason IS NOT NULL""",
)

MIGRATE_AND_REPORT = build_query(
    *_MIGRATION_CTES,
    hire_time_cte("hires", "migrated"),
    select=quarter_report_sql("hires", "department_loaded", "job_loaded"),
)

RESUME_MIGRATION = build_query(
    *_MIGRATION_CTES,
    select="""
    SELECT line_no, if(reason IS NULL, 'stored', 'rejected') AS outcome,
           if(reason IS NULL, id, NULL) AS id
    FROM hire_lines""",
)

UPSERT_DEPARTMENTS_CSV = _upsert_sql("departments", "department")
UPSERT_JOBS_CSV = _upsert_sql("jobs", "job")

APPEND_HIRES_CSV = build_query(
    *VALIDATED_EXPORT_CTES,
    insert_outcome_cte("hire_lines", "hire_checks", "line_no"),
    select=f"""
    SELECT {HIRE_COLUMNS}, line_no FROM hire_lines WHERE outcome = 'stored'
    UNION ALL SELECT {HIRE_COLUMNS}, NULL FROM hired_employees""",
)

CATALOG_UPSERT_PREVIEW = build_query(
    *_CATALOG_CTES,
    select=union_catalogs(
        """SELECT '{table}' AS table_name, n.id, o.{label} AS old_name, n.{label} AS new_name,
            (SELECT count(*) FROM hired_employees WHERE {label}_id = n.id) AS hires
        FROM {label}_loaded n LEFT JOIN {table} o ON o.id = n.id
        WHERE o.{label} IS DISTINCT FROM n.{label}"""
    ),
)

RECONCILE_CSV_WITH_STORE = build_query(
    *VALIDATED_EXPORT_CTES,
    select=f"""
    SELECT file_name, count(fault) AS invalid,
           count(*) FILTER (fault IS NULL AND h.id IS NULL) AS not_stored,
           count(h.id) FILTER (fault IS NULL AND {differing("c", "h")} = '') AS matching,
           count(h.id) FILTER (fault IS NULL AND {differing("c", "h")} != '') AS differing
    FROM hire_checks c LEFT JOIN hired_employees h ON h.id = c.id GROUP BY file_name""",
)
