"""DuckDB SQL text-parsing expressions and CTEs shared by the ``*_sql`` modules.

These are deliberately independent of the Spark implementation, using window functions where Spark
aggregates and date casts where Spark uses regexes. DuckDB's JSON parser is more lenient than
request validation (it allows ``NaN`` and trailing commas, and takes the first value of a duplicate
key), and its ``lower`` only maps characters one-to-one, so those edge cases are tested against
Python instead.
"""

from hireledger.plans.reports import REPORT_YEAR

YEAR = REPORT_YEAR
HIRE_COLUMNS = "id, name, datetime, department_id, job_id"
HIRE_FIELDS = HIRE_COLUMNS.split(", ")

_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_DIGITS = r"[+-]?\d+(_\d+)*"
_TIME = r"([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d([.,]\d+)?)?|[0-5]\d([0-5]\d([.,]\d+)?)?)?"
_AFTER_DATE = f"((?s:.){_TIME}([+-]{_TIME})?)?"


def build_query(*steps: str, select: str) -> str:
    """Build a SQL statement from the CTEs in ``steps`` and a final ``select``."""
    return f"WITH {', '.join(steps)}\n{select}"


def blank(text: str) -> str:
    """Return SQL that checks whether ``text`` is null, empty or only whitespace."""
    return f"coalesce(regexp_full_match({text}, '{_SPACE}*'), true)"


def folded(text: str) -> str:
    """Return SQL that lowercases ``text`` and trims and collapses its whitespace."""
    return f"lower(trim(regexp_replace({text}, '{_SPACE}+', ' ', 'g'), ' '))"


def parse_integer_sql(text: str, fraction_pattern: str = "") -> str:
    """Return SQL that parses ``text`` as an integer, allowing a ``fraction_pattern`` suffix."""
    digits = f"regexp_replace(split_part({text}, '.', 1), '[^0-9-]', '', 'g')"
    pattern = rf"[\t-\r ]*{_DIGITS}{fraction_pattern}[\t-\r ]*"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({digits} AS BIGINT) END"


def is_iso_datetime_sql(text: str) -> str:
    """Return SQL that checks whether ``text`` is a valid ISO-8601 date or datetime."""
    normalized = f"replace({text}, 'Z', '+00:00')"
    compact = f"replace({text}, '-', '')"
    weeks_in_year = f"weekofyear(TRY_CAST({text}[1:4] || '-12-28' AS DATE))"
    return rf"""coalesce({text}[1:4] != '0000' AND CASE
        WHEN regexp_full_match({normalized}, '(\d{{4}}-\d\d-\d\d|\d{{8}}){_AFTER_DATE}')
            THEN TRY_CAST(concat_ws('-', {compact}[1:4], {compact}[5:6], {compact}[7:8]) AS DATE) IS NOT NULL
        WHEN regexp_full_match({normalized}, '\d{{4}}(-W\d\d(-[1-7])?|W\d\d[1-7]?){_AFTER_DATE}')
            THEN TRY_CAST({compact}[6:7] AS INT) BETWEEN 1 AND {weeks_in_year}
        END, false)"""


def wall_time(text: str) -> str:
    """Return SQL that parses a valid hire time as a local timestamp, ignoring its UTC offset."""
    time_pattern = (
        r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-](0\d|1[0-4]):[0-5]\d)?"
    )
    local_datetime = rf"regexp_extract({text}, '^.{{10}}(.\d\d:\d\d(:\d\d)?)?')"
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ]{time_pattern})?')
        AND {text}[1:4] != '0000' THEN TRY_CAST({local_datetime} AS TIMESTAMP) END"""


def hire_time(text: str) -> str:
    """Return SQL that parses the hire time as a UTC timestamp."""
    minutes = (
        f"TRY_CAST({text}[-6:-6] || '1' AS INT)"
        f" * (TRY_CAST({text}[-5:-4] AS INT) * 60 + TRY_CAST({text}[-2:] AS INT))"
    )
    offset = (
        rf"CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$') THEN {minutes} ELSE 0 END"
    )
    return f"({wall_time(text)} - to_minutes({offset}))"


def utc(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def hire_time_cte(name: str, source: str, local: bool = False) -> str:
    """Build a CTE that adds the hire time to ``source`` as ``t``, in UTC unless ``local`` is set."""
    parse_time = wall_time if local else hire_time
    return f"{name} AS (SELECT *, {parse_time('datetime')} AS t FROM {source})"


def quarter_report_sql(
    source: str, departments: str = "departments", jobs: str = "jobs"
) -> str:
    """Return SQL for the quarterly report over a ``hire_time_cte`` source."""
    quarters = ", ".join(
        f"count(*) FILTER (quarter(t) = {n}) AS q{n}" for n in range(1, 5)
    )
    return f"""SELECT d.department, j.job, {quarters} FROM {source} h
        JOIN {departments} d ON d.id = h.department_id JOIN {jobs} j ON j.id = h.job_id
        WHERE year(t) = {YEAR} GROUP BY ALL"""


def department_counts_sql(source: str, departments: str = "departments") -> str:
    """Return SQL for the year's hires per department in a ``hire_time_cte``, with the average."""
    return f"""SELECT d.id, d.department, count(h.id) AS hired, avg(count(h.id)) OVER () AS average
        FROM {departments} d
        LEFT JOIN (FROM {source} WHERE year(t) = {YEAR}) h ON h.department_id = d.id
        GROUP BY d.id, d.department"""


def above_average_sql(source: str, departments: str = "departments") -> str:
    """Return SQL that filters ``department_counts_sql`` to the departments above the average."""
    counts = department_counts_sql(source, departments)
    return f"SELECT id, department, hired FROM ({counts}) WHERE hired > average"


def differing(left: str, right: str) -> str:
    """Return SQL for the comma-separated names of non-key fields that differ between two hires."""
    names = (
        f"CASE WHEN {left}.{f} != {right}.{f} THEN '{f}' END" for f in HIRE_FIELDS[1:]
    )
    return f"concat_ws(',', {', '.join(names)})"


def split_lines_cte(name: str, source: str, columns: list[str]) -> str:
    """Build a CTE that splits CSV lines into ``fields``, aliasing the first ones as ``columns``."""
    quoted_pattern = """'(?s)^"((?:[^"]|"")*)"?(.*)'"""
    fields = f"""CASE WHEN line = '' THEN [] ELSE list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
        lambda f: CASE WHEN f[1] = '"'
            THEN replace(regexp_extract(f, {quoted_pattern}, 1), '""', '"')
                 || regexp_extract(f, {quoted_pattern}, 2)
            ELSE f END) END"""
    projection = ", ".join(
        f"fields[{position}] AS {column}" for position, column in enumerate(columns, 1)
    )
    return f"{name} AS (SELECT *, {projection} FROM (SELECT *, {fields} AS fields FROM {source}))"


def validation_cte(
    name: str, source: str, departments: str = "departments", jobs: str = "jobs"
) -> str:
    """Build a CTE that parses the ids of raw hires and adds the first validation error as ``fault``.

    ``departments`` and ``jobs`` follow ``SELECT id FROM``, and may refer to the record as ``r``.
    """
    required_field_checks = " ".join(
        f"WHEN {blank(f)} THEN 'missing required field: {f}'" for f in HIRE_FIELDS
    )

    def invalid_integer_message(field: str) -> str:
        return f"'{field} value is not a valid integer: ''' || r.{field} || ''''"

    return f"""{name} AS (
        SELECT * EXCLUDE (i, d, j) REPLACE (i AS id, d AS department_id, j AS job_id),
            CASE {required_field_checks}
            WHEN i IS NULL THEN {invalid_integer_message("id")}
            WHEN NOT {is_iso_datetime_sql("datetime")}
                THEN 'invalid datetime format (expected ISO-8601): ''' || datetime || ''''
            WHEN d IS NULL THEN {invalid_integer_message("department_id")}
            WHEN j IS NULL THEN {invalid_integer_message("job_id")}
            WHEN d NOT IN (SELECT id FROM {departments})
                THEN 'department_id ' || d || ' does not exist'
            WHEN j NOT IN (SELECT id FROM {jobs}) THEN 'job_id ' || j || ' does not exist'
            END AS fault
        FROM (SELECT *, {parse_integer_sql("id")} AS i, {parse_integer_sql("department_id")} AS d,
                     {parse_integer_sql("job_id")} AS j FROM {source}) r)"""


def insert_outcome_cte(
    name: str, source: str, order_by: str, stored: str | None = "hired_employees"
) -> str:
    """Build a CTE that adds the insert ``outcome`` and ``reason`` to a ``validation_cte`` source."""
    id_exists = f"id IN (SELECT id FROM {stored})" if stored else "false"
    return f"""{name} AS (
        SELECT *, CASE WHEN outcome = 'duplicate' THEN 'id already exists' ELSE fault END AS reason
        FROM (SELECT *, CASE WHEN fault IS NOT NULL THEN 'invalid'
            WHEN {id_exists} OR row_number() OVER (PARTITION BY id, fault ORDER BY {order_by}) > 1
                THEN 'duplicate'
            ELSE 'stored' END AS outcome FROM {source}))"""


def cast_ids_to_text(source: str) -> str:
    """Return a subquery that casts the ids of typed hires to text, as ``validation_cte`` expects."""
    id_casts = ", ".join(
        f"{name}::VARCHAR AS {name}" for name in ("id", "department_id", "job_id")
    )
    return f"(SELECT * REPLACE ({id_casts}) FROM {source})"


def union_catalogs(template: str) -> str:
    """Union ``template`` over departments and jobs, substituting ``{table}`` and ``{label}``."""
    return " UNION ALL ".join(
        f"({template})".replace("{table}", table).replace("{label}", label)
        for table, label in (("departments", "department"), ("jobs", "job"))
    )
