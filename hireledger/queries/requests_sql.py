"""DuckDB SQL equivalents of the queries in ``queries.requests``."""

from hireledger.queries.terms_sql import (
    HIRE_COLUMNS,
    above_average_sql,
    cast_ids_to_text,
    union_catalogs,
    validation_cte,
    parse_integer_sql,
    insert_outcome_cte,
    build_query,
    hire_time_cte,
)
from hireledger.schemas import STORED_TABLES

_ZERO_FRACTION = r"(\.0+)?"
_ORDER = "request_id, record_index"


def _json_integer_field(key: str) -> str:
    text = f"(element ->> '$.{key}')"
    return f"""CASE json_type(element, '$.{key}')
        WHEN 'BOOLEAN' THEN ({text} = 'true')::BIGINT
        WHEN 'DOUBLE' THEN CASE WHEN TRY_CAST({text} AS DOUBLE) % 1 = 0
            THEN TRY_CAST(TRY_CAST({text} AS DOUBLE) AS BIGINT) END
        ELSE {parse_integer_sql(text, _ZERO_FRACTION)} END AS {key}"""


def _json_string_field(key: str) -> str:
    text = f"nullif(element ->> '$.{key}', '')"
    return (
        f"CASE WHEN json_type(element, '$.{key}') = 'VARCHAR' THEN {text} END AS {key}"
    )


def _catalog_ctes(table: str, label: str) -> str:
    request_records = f"""(SELECT {_ORDER}, target, id, {label}, NULL::VARCHAR AS fault
        FROM records WHERE target = '{table}')"""
    return f"""{insert_outcome_cte(f"{label}_verdicts", request_records, _ORDER, table)},
    {label}_grown AS (
        SELECT id, {label}, request_id FROM {label}_verdicts WHERE outcome = 'stored'
        UNION ALL SELECT id, {label}, NULL FROM {table})"""


def _catalog_as_of_request(label: str) -> str:
    return f"{label}_grown c WHERE c.request_id IS NULL OR c.request_id < r.request_id"


VALIDATION_CTES = (
    """bodies AS (
        SELECT request_id, received_at, target,
               target IN ('departments', 'jobs', 'hired_employees') AS known,
               CASE WHEN known AND json_valid(body) THEN body END AS document,
               CASE WHEN json_type(document, '$.records') = 'ARRAY'
                    THEN json_extract(document, '$.records[*]') END AS elements
        FROM ingest_requests)""",
    f"""typed AS (
        SELECT request_id, received_at, target, record_index, element,
               {_json_integer_field("id")}, {_json_string_field("name")},
               {_json_string_field("datetime")}, {_json_integer_field("department_id")}, {_json_integer_field("job_id")},
               {_json_string_field("department")}, {_json_string_field("job")}
        FROM (SELECT request_id, received_at, target, unnest(elements) AS element,
                     unnest(range(len(elements)))::INT AS record_index FROM bodies))""",
    """bad AS (
        SELECT request_id, count(*) AS bad_count FROM typed
        WHERE id IS NULL OR CASE target
            WHEN 'departments' THEN department IS NULL WHEN 'jobs' THEN job IS NULL
            ELSE name IS NULL OR datetime IS NULL OR department_id IS NULL OR job_id IS NULL END
        GROUP BY request_id)""",
    """gated AS (
        SELECT request_id, len(elements)::INT AS record_count,
               if(elements IS NULL, NULL, coalesce(bad_count, 0))::INT AS bad_records,
               CASE WHEN NOT known THEN 'unknown target' WHEN document IS NULL THEN 'not json'
                    WHEN elements IS NULL THEN 'no records' WHEN record_count = 0 THEN 'empty batch'
                    WHEN record_count > 1000 THEN 'too many records'
                    WHEN bad_records > 0 THEN 'bad record' ELSE 'ok' END AS verdict
        FROM bodies LEFT JOIN bad USING (request_id))""",
    """records AS (
        SELECT * EXCLUDE (element) FROM typed
        SEMI JOIN (FROM gated WHERE verdict = 'ok') USING (request_id))""",
    "hire_records AS (FROM records WHERE target = 'hired_employees')",
)
CATALOG_CTES = (
    *VALIDATION_CTES,
    _catalog_ctes("departments", "department"),
    _catalog_ctes("jobs", "job"),
)
SERVICE_CTES = (
    *CATALOG_CTES,
    validation_cte(
        "hire_checks",
        cast_ids_to_text("hire_records"),
        _catalog_as_of_request("department"),
        _catalog_as_of_request("job"),
    ),
    insert_outcome_cte("hire_verdicts", "hire_checks", _ORDER),
    f"""verdicts AS (
        SELECT {_ORDER}, target, id, reason FROM hire_verdicts
        UNION ALL SELECT {_ORDER}, target, id, reason FROM department_verdicts
        UNION ALL SELECT {_ORDER}, target, id, reason FROM job_verdicts)""",
)

BATCH_GATE = build_query(
    *VALIDATION_CTES,
    select="SELECT request_id, verdict, record_count, bad_records FROM gated",
)

EXPLODE_HIRE_BATCHES = build_query(
    *VALIDATION_CTES, select=f"SELECT {_ORDER}, {HIRE_COLUMNS} FROM hire_records"
)

EXPLODE_CATALOG_BATCHES = build_query(
    *VALIDATION_CTES,
    select=union_catalogs(
        """SELECT target AS table_name, request_id, record_index, id, {label} AS name
        FROM records WHERE target = '{table}'"""
    ),
)

INGEST_DEPARTMENT_BATCHES = build_query(
    *CATALOG_CTES, select="SELECT * FROM department_grown"
)
INGEST_JOB_BATCHES = build_query(*CATALOG_CTES, select="SELECT * FROM job_grown")

INGEST_HIRE_BATCHES = build_query(
    *VALIDATION_CTES,
    validation_cte("hire_checks", cast_ids_to_text("hire_records")),
    insert_outcome_cte("hire_verdicts", "hire_checks", _ORDER),
    select=f"SELECT {HIRE_COLUMNS}, request_id FROM hire_verdicts WHERE outcome = 'stored'",
)

REPLAY_REQUESTS = build_query(
    *SERVICE_CTES,
    select="""
    SELECT request_id,
           CASE verdict WHEN 'ok' THEN 201 WHEN 'unknown target' THEN 404 ELSE 422 END AS status,
           count(id) - count(reason) AS inserted, count(reason) AS rejected
    FROM gated LEFT JOIN verdicts USING (request_id) GROUP BY 1, 2""",
)

_FIELD_ERRORS = " UNION ALL ".join(
    f"""SELECT {_ORDER}, {position},
               if(json_exists(element, '$.{name}'), 'invalid {name}', 'missing {name}')
        FROM spoiled WHERE target = '{table.name}' AND is_object AND {name} IS NULL"""
    for table in STORED_TABLES
    for position, name in enumerate(table.columns)
)

ANSWER_REQUESTS = build_query(
    *SERVICE_CTES,
    """spoiled AS (
        SELECT *, json_type(element) = 'OBJECT' AS is_object FROM typed
        SEMI JOIN (FROM gated WHERE verdict = 'bad record') USING (request_id))""",
    f"""faults AS (
        SELECT {_ORDER}, 0 AS place, reason FROM verdicts WHERE reason IS NOT NULL
        UNION ALL SELECT {_ORDER}, 0, 'not an object' FROM spoiled WHERE NOT is_object
        UNION ALL {_FIELD_ERRORS})""",
    """listed AS (
        SELECT request_id, list(record_index || ': ' || reason ORDER BY record_index, place) AS told
        FROM faults GROUP BY request_id)""",
    select="""
    SELECT request_id,
           CASE verdict WHEN 'ok' THEN 201 WHEN 'unknown target' THEN 404 ELSE 422 END AS status,
           if(status = 201, record_count - coalesce(len(told), 0), 0) AS inserted,
           if(status = 201, coalesce(len(told), 0), 0) AS rejected,
           coalesce(told, if(status = 422, ['invalid body'], [])) AS errors
    FROM gated LEFT JOIN listed USING (request_id)""",
)

REQUEST_ERRORS = build_query(
    *SERVICE_CTES, select="SELECT * FROM verdicts WHERE reason IS NOT NULL"
)

INGEST_AND_RANK_DEPARTMENTS = build_query(
    *SERVICE_CTES,
    f"""all_hires AS (
        SELECT {HIRE_COLUMNS} FROM hire_verdicts WHERE outcome = 'stored'
        UNION ALL SELECT {HIRE_COLUMNS} FROM hired_employees)""",
    hire_time_cte("hires", "all_hires"),
    select=above_average_sql("hires", "department_grown"),
)
