"""Row-level validation shared by all sources: exports, requests, the feed, the log and snapshots.

Catalog joins have no hint. Spark broadcasts a catalog whose measured size is under its threshold,
and otherwise shuffles both sides. The joins use distinct ids, so they can't duplicate rows.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.datetimes import is_iso
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.functions.text import integer_value, is_blank
from hireledger.schemas import CATALOGS, HIRES, INTEGER_FIELDS, Catalog

# Reject reasons, in validation order. Consumers of the log depend on the exact wording.
MISSING_FIELD = "missing required field: {field}"
NOT_AN_INTEGER = "{field} value is not a valid integer: '%s'"
INVALID_DATETIME = "invalid datetime format (expected ISO-8601): '%s'"
UNKNOWN_ID = "{field} %s does not exist"
ID_EXISTS = "id already exists"
INCOMPLETE_CATALOG_LINE = "missing id or {label} name"
BAD_CATALOG_ID = "id is not a valid integer"


def with_exists_flag(
    df: DataFrame,
    key_col: str,
    catalog: DataFrame,
    flag_col: str,
    as_of: str | None = None,
) -> DataFrame:
    """Add ``flag_col``: whether ``key_col`` matches at least one ``id`` in ``catalog``.

    If ``as_of`` is set, both sides must have that column, and a catalog entry only matches rows
    with a later value. An entry whose ``as_of`` is null is treated as having always existed.
    """
    entries = catalog.selectExpr("id AS _entry").distinct()
    join_condition = f"{key_col} = _entry"
    if as_of:
        valid_from = F.expr(
            f"IF(count({as_of}) = count(*), min({as_of}), NULL) AS _since"
        )
        entries = catalog.groupBy(F.expr("id AS _entry")).agg(valid_from)
        join_condition += f" AND (_since IS NULL OR _since < {as_of})"
    joined = df.join(entries, F.expr(join_condition), "left")
    return joined.selectExpr(*df.columns, f"_entry IS NOT NULL AS {flag_col}")


def _has_string_ids(records: DataFrame) -> bool:
    return dict(records.dtypes)["id"] == "string"


def with_id_checks(
    records: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    as_of: str | None = None,
) -> DataFrame:
    """Add ``<field>_value`` for the three ids, plus ``department_known`` and ``job_known``.

    The id columns of ``records`` may be raw strings or integers.
    """
    parse_id = integer_value if _has_string_ids(records) else F.col
    typed = with_pushdown_barrier(
        records, **{f"{name}_value": parse_id(name) for name in INTEGER_FIELDS}
    )
    with_department_flag = with_exists_flag(
        typed, "department_id_value", departments, "department_known", as_of
    )
    return with_exists_flag(
        with_department_flag, "job_id_value", jobs, "job_known", as_of
    )


@cache
def _first_reject_reason(has_string_ids: bool) -> Column:
    def check_required(field: str) -> Column:
        is_missing = is_blank(field)
        if field in INTEGER_FIELDS:
            is_unparsed = F.isnull(f"{field}_value")
            is_missing = is_unparsed & is_missing if has_string_ids else is_unparsed
        return F.when(is_missing, MISSING_FIELD.format(field=field))

    def check_format(field: str) -> Column:
        if field == "datetime":
            return F.when(~is_iso(field), F.format_string(INVALID_DATETIME, field))
        message = F.format_string(NOT_AN_INTEGER.format(field=field), field)
        return F.when(F.isnull(f"{field}_value"), message)

    def check_foreign_key(catalog: Catalog) -> Column:
        message = F.format_string(
            UNKNOWN_ID.format(field=catalog.key), f"{catalog.key}_value"
        )
        return F.when(~F.col(f"{catalog.label}_known"), message)

    return F.coalesce(
        *(check_required(field) for field in HIRES.columns),
        *(check_format(field) for field in HIRES.columns if field != "name"),
        *(check_foreign_key(catalog) for catalog in CATALOGS),
    )


def check_hires(
    records: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    as_of: str | None = None,
) -> DataFrame:
    """Cast the three ids to integers and add ``reason``: the first failed rule, or null if valid.

    The rules, in order: no field is blank; each field is well formed, from left to right; the
    department exists; the job exists. Other columns pass through, and text is left unchanged.
    """
    checked = with_id_checks(records, departments, jobs, as_of)
    output_cols = (
        f"{name}_value AS {name}" if name in INTEGER_FIELDS else name
        for name in records.columns
    )
    validated = checked.withColumn(
        "reason", _first_reject_reason(_has_string_ids(records))
    )
    return validated.selectExpr(*output_cols, "reason")


def filter_valid_hires(
    records: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return the records that pass every validation rule, with ids cast to integers."""
    return (
        check_hires(records, departments, jobs).filter("reason IS NULL").drop("reason")
    )


def validate_catalog(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Cast the id of exported catalog records to an integer and add ``reason``, null if valid."""
    is_incomplete = is_blank("id") | is_blank(catalog.label)
    reason = F.coalesce(
        F.when(is_incomplete, INCOMPLETE_CATALOG_LINE.format(label=catalog.label)),
        F.when(integer_value("id").isNull(), BAD_CATALOG_ID),
    )
    return records.withColumns({"id": integer_value("id"), "reason": reason})
