"""Proposed corrections to rejected hires, for manual review. Nothing is stored.

Each fix is listed by name with the record it changed. Proposals then go through the standard
validation, so that reviewers can see whether the corrected record would be accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.csv_text import csv_fields
from hireledger.functions.mending import (
    datetime_fix,
    day_first_vote,
    fix,
    integer_fix,
    realignment,
)
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.functions.text import folded, integer_value, is_blank
from hireledger.operators.admission import admit, candidate_stored_ids
from hireledger.operators.changes import DETAILS, details_struct
from hireledger.operators.frames import union_all
from hireledger.operators.skew import salted_lookup_join
from hireledger.operators.validation import check_hires
from hireledger.plans.models import DepartmentModel
from hireledger.schemas import HIRES, INTEGER_FIELDS
from hireledger.session import materialize
from hireledger.sources.exports import parse_export_records
from hireledger.sources.reject_log import parse_logged_hires


def find_rejected_records(
    export_lines: DataFrame,
    feed: DataFrame,
    log_lines: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
) -> DataFrame:
    """Return ``source, position, fields, reason`` for invalid export, feed and log records."""

    def select_rejected(
        source: str, records: DataFrame, position_col: str, fields: Column
    ) -> DataFrame:
        validated = check_hires(
            records.withColumn("raw", F.array(*HIRES.columns)), departments, jobs
        )
        return (
            validated.filter("reason IS NOT NULL")
            .select(F.lit(source), position_col, fields, "reason")
            .toDF("source", "position", "fields", "reason")
        )

    extra_fields = "filter(try_cast(record AS ARRAY<STRING>), (field, place) -> place >= size(raw))"
    logged_fields = F.expr(f"concat(raw, coalesce({extra_fields}, array()))")
    return union_all(
        select_rejected(
            "csv",
            parse_export_records(export_lines, HIRES),
            "line_no",
            csv_fields("line"),
        ),
        select_rejected("feed", feed, "seq", F.col("raw")).distinct(),
        select_rejected("log", parse_logged_hires(log_lines), "line_no", logged_fields),
    )


def _apply_fixes(rows: DataFrame, **fixes: Column) -> DataFrame:
    """Apply each named column's fix, where there is one, and record it in the ``fixes`` column."""
    proposed = with_pushdown_barrier(
        rows, **{f"new_{name}": column for name, column in fixes.items()}
    )
    update_exprs = {
        name: f"coalesce(new_{name}.value, {name}) AS {name}" for name in fixes
    }
    fix_labels = ", ".join(f"'{name}: ' || new_{name}.fix" for name in fixes)
    update_exprs["fixes"] = f"concat_ws('; ', nullif(fixes, ''), {fix_labels}) AS fixes"
    return proposed.selectExpr(*(update_exprs.get(name, name) for name in rows.columns))


def _realign_fields(rejected: DataFrame) -> DataFrame:
    """Realign each record's fields and expand them into the five hire columns."""
    originals = rejected.selectExpr("*", "to_json(fields) AS original", "'' AS fixes")
    columns = {name: F.get("fields", index) for index, name in enumerate(HIRES.columns)}
    return (
        _apply_fixes(originals, fields=realignment("fields"))
        .withColumns(columns)
        .drop("fields")
    )


def _normalize_formats(rows: DataFrame) -> DataFrame:
    """Normalize malformed id and datetime strings.

    An ambiguous date like ``03/04/2021`` uses the majority day/month order among unambiguous dates
    with the same source and layout.
    """
    format_columns = {
        "has_time": F.col("datetime").contains(":"),
        "vote": day_first_vote("datetime"),
    }
    with_votes = rows.withColumns(format_columns)
    # Safe to broadcast: three sources and two layouts produce only a few rows.
    vote_totals = F.broadcast(
        with_votes.groupBy("source", "has_time").agg(F.expr("sum(vote) AS habit"))
    )
    normalized = _apply_fixes(
        with_votes.join(vote_totals, ["source", "has_time"], "left"),
        datetime=datetime_fix("datetime", F.expr("IF(vote = 0, habit >= 0, vote > 0)")),
        **{field: integer_fix(field) for field in INTEGER_FIELDS},
    )
    return normalized.select(*rows.columns)


def _backfill_from_store(rows: DataFrame, hires: DataFrame) -> DataFrame:
    """Fill blank fields from the stored hire with the same id, if its name or datetime matches."""
    keyed = with_pushdown_barrier(rows, id_value=integer_value("id"))
    stored = hires.select(F.expr("id AS id_value"), details_struct("kept"))
    joined = salted_lookup_join(
        keyed, stored, ["id_value"], spread="position", how="left"
    )
    is_same_hire = (folded("name") == folded("kept.name")) | F.expr(
        "datetime = kept.datetime"
    )
    backfills = {
        name: fix(
            "from stored hire",
            is_blank(name) & is_same_hire,
            F.expr(f"string(kept.{name})"),
        )
        for name in DETAILS
    }
    return _apply_fixes(joined, **backfills).select(*rows.columns)


def _impute_department(
    rows: DataFrame, model: DepartmentModel, min_confidence: float
) -> DataFrame:
    predictions = model.with_likeliest(
        with_pushdown_barrier(rows, job_id_value=integer_value("job_id"))
    )
    should_impute = is_blank("department_id") & (
        F.col("likeliest.confidence") >= min_confidence
    )
    department_fix = fix(
        "usual for the job", should_impute, F.expr("string(likeliest.suggested_id)")
    )
    return _apply_fixes(predictions, department_id=department_fix).select(*rows.columns)


def propose_repairs(
    rejected: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    hires: DataFrame,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return one proposal per row of ``find_rejected_records`` that has an applicable fix.

    Each row has the ``original`` fields as JSON, the five proposed fields, the ``fixes`` applied
    and the ``remaining_reason``, null if the proposal would currently be stored. Among valid
    proposals with the same id, only the first by source and position would be. A missing
    department is imputed from the job only if the prediction reaches ``min_confidence``.
    """
    rows = materialize(
        _realign_fields(rejected.withColumnRenamed("reason", "rejected_for"))
    )
    rows = _backfill_from_store(materialize(_normalize_formats(rows)), hires)
    rows = _impute_department(
        rows, DepartmentModel(hires, departments, jobs), min_confidence
    )
    proposals = rows.filter("fixes != ''").withColumn(
        "proposed", F.struct(*HIRES.columns)
    )
    validated = materialize(check_hires(proposals, departments, jobs))
    return admit(
        validated, candidate_stored_ids(hires, validated), ["source", "position"]
    ).selectExpr(
        "source",
        "position",
        "rejected_for AS reason",
        "original",
        "proposed.*",
        "fixes",
        "reason AS remaining_reason",
    )
