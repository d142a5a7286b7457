"""Audits of the stored tables against each other, their exports and their snapshots."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.datetimes import hire_day, wall_day
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.functions.text import folded
from hireledger.operators.admission import upsert
from hireledger.operators.changes import changed_hires, details_struct, differing
from hireledger.operators.frames import union_tables, sum_columns, union_all
from hireledger.operators.ordering import with_previous_max
from hireledger.operators.skew import join_group_aggregates, salted_lookup_join
from hireledger.operators.validation import (
    validate_catalog,
    check_hires,
    with_exists_flag,
)
from hireledger.plans.reports import REPORT_YEAR
from hireledger.schemas import CATALOGS, HIRES, Catalog, Table
from hireledger.sources.exports import parse_export_records

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def with_hire_counts(entries: DataFrame, hires: DataFrame) -> DataFrame:
    """Add the number of ``hires`` that reference each catalog entry from ``union_tables``."""
    foreign_keys = [F.expr(f"{catalog.key} AS {catalog.name}") for catalog in CATALOGS]
    counts = (
        hires.unpivot([], foreign_keys, "table_name", "id")
        .groupBy("table_name", "id")
        .count()
    )
    joined = entries.join(counts, ["table_name", "id"], "left")
    return joined.selectExpr(*entries.columns, "coalesce(count, 0) AS hires")


def _with_catalog_flags(
    df: DataFrame, departments: DataFrame, jobs: DataFrame, suffix: str
) -> DataFrame:
    with_department_flag = with_exists_flag(
        df, "department_id", departments, f"department_{suffix}"
    )
    return with_exists_flag(with_department_flag, "job_id", jobs, f"job_{suffix}")


def catalog_name_collisions(
    catalogs: Mapping[Catalog, DataFrame], hires: DataFrame
) -> DataFrame:
    """Find entries whose names match ignoring case and spacing; ``merged`` flags exact matches."""
    entries = union_tables(catalogs).withColumn("folded", folded("name"))
    group_id = F.expr("min(id) AS group_id")
    normalized_matches = join_group_aggregates(
        entries, ["table_name", "folded"], "id", group_id
    )
    exact_matches = join_group_aggregates(entries, ["table_name", "name"], "id")
    flagged = normalized_matches.join(
        exact_matches.selectExpr("table_name", "id", "true AS merged"),
        ["table_name", "id"],
        "left",
    )
    collisions = flagged.selectExpr(
        "table_name", "id", "name", "group_id", "merged IS NOT NULL AS merged"
    )
    return with_hire_counts(collisions, hires)


def catalog_upsert_preview(
    exports: Mapping[Catalog, DataFrame],
    catalogs: Mapping[Catalog, DataFrame],
    hires: DataFrame,
) -> DataFrame:
    """Return the entries that upserting ``exports`` would add or rename, with their hire counts."""

    def preview_changes(catalog: Catalog) -> DataFrame:
        validated = validate_catalog(
            parse_export_records(exports[catalog], catalog), catalog
        )
        merged = upsert(validated, catalogs[catalog], catalog)
        return merged.filter("action IN ('inserted', 'updated')").selectExpr(
            "id", "old_name", f"{catalog.label} AS new_name"
        )

    return with_hire_counts(
        union_tables({catalog: preview_changes(catalog) for catalog in exports}), hires
    )


def reconcile_export(
    lines: DataFrame, departments: DataFrame, jobs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count the lines per hires export file that are invalid, not stored, matching or differing."""
    exported = check_hires(
        parse_export_records(lines, HIRES), departments, jobs
    ).select(
        "line_no",
        "file_name",
        F.expr("IF(reason IS NULL, id, NULL) AS id"),
        details_struct("exported"),
    )
    stored_details = stored.select("id", details_struct("kept"))
    return (
        salted_lookup_join(
            exported, stored_details, ["id"], spread="line_no", how="left"
        )
        .groupBy("file_name")
        .agg(
            F.expr("count_if(id IS NULL) AS invalid"),
            F.expr("count_if(id IS NOT NULL AND kept IS NULL) AS not_stored"),
            F.expr("count_if(exported = kept) AS matching"),
            F.expr("count_if(exported != kept) AS differing"),
        )
    )


def orphan_hires(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    snapshot_departments: DataFrame,
    snapshot_jobs: DataFrame,
) -> DataFrame:
    """Find hires whose department or job is missing, and flag those recoverable from snapshots."""
    orphans = _with_catalog_flags(hires, departments, jobs, "known").filter(
        "NOT (department_known AND job_known)"
    )
    return _with_catalog_flags(
        orphans, snapshot_departments, snapshot_jobs, "saved"
    ).selectExpr(
        "id",
        "department_id",
        "job_id",
        "IF(job_known, 'department', IF(department_known, 'job', 'both')) AS missing",
        "(department_known OR department_saved) AND (job_known OR job_saved) AS recoverable",
    )


def report_coverage(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count, per department id, the hires in the quarterly report and the exclusions by reason."""
    pair_counts = (
        hires.select(
            "department_id", "job_id", F.year(hire_day("datetime")).alias("hire_year")
        )
        .groupBy("department_id", "job_id")
        .agg(
            F.expr("count_if(hire_year IS NULL) AS no_time"),
            F.expr(f"count_if(hire_year != {year:d}) AS other_year"),
            F.expr(f"count_if(hire_year = {year:d}) AS in_year"),
        )
    )
    return (
        _with_catalog_flags(pair_counts, departments, jobs, "known")
        .groupBy("department_id")
        .agg(
            *sum_columns(["no_time", "other_year"]),
            F.expr("sum(IF(department_known, 0, in_year)) AS no_department"),
            F.expr("sum(IF(department_known AND NOT job_known, in_year, 0)) AS no_job"),
            F.expr("sum(IF(department_known AND job_known, in_year, 0)) AS counted"),
        )
    )


def zone_shifted_hires(hires: DataFrame) -> DataFrame:
    """Find hires whose quarter differs between UTC and local time."""

    def quarter_label_sql(date_col: str) -> str:
        return f"format_string('%04d-Q%d', year({date_col}), quarter({date_col}))"

    non_utc_hires = hires.filter("NOT endswith(datetime, 'Z')")
    dated_hires = with_pushdown_barrier(
        non_utc_hires, utc_day=hire_day("datetime"), local_day=wall_day("datetime")
    )
    return dated_hires.filter("quarter(utc_day) != quarter(local_day)").selectExpr(
        "id",
        "datetime",
        f"{quarter_label_sql('utc_day')} AS utc_quarter",
        f"{quarter_label_sql('local_day')} AS local_quarter",
    )


def backup_diff(hires: DataFrame, snapshot_hires: DataFrame) -> DataFrame:
    """Return hires added, removed or changed since a snapshot, with the columns that differ."""
    changes = changed_hires(snapshot_hires, hires).withColumn(
        "change",
        F.expr("IF(before IS NULL, 'added', IF(after IS NULL, 'removed', 'changed'))"),
    )
    changed_columns = F.when(F.expr("change = 'changed'"), differing("before", "after"))
    return changes.select("id", "change", changed_columns.alias("differing"))


def restore_impact(
    stored: Mapping[Table, DataFrame], snapshots: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count orphans for all eight combinations of tables to restore, scanning each table once."""
    pair_counts = (
        stored[HIRES]
        .selectExpr("*", "false AS saved")
        .unionByName(snapshots[HIRES].selectExpr("*", "true AS saved"))
        .groupBy("saved", "department_id", "job_id")
        .count()
    )
    for suffix, tables in (("known", stored), ("saved", snapshots)):
        pair_counts = _with_catalog_flags(
            pair_counts, *(tables[catalog] for catalog in CATALOGS), suffix
        )

    def outcome_sql(
        restore_departments: bool, restore_jobs: bool, restore_hires: bool
    ) -> str:
        has_department = (
            "department_saved" if restore_departments else "department_known"
        )
        has_job = "job_saved" if restore_jobs else "job_known"

        def hire_count_sql(condition: str) -> str:
            return f"coalesce(sum(IF(saved = {restore_hires} AND {condition}, count, 0)), 0)"

        return f"""struct(
            {restore_departments} AS restore_departments,
            {restore_jobs} AS restore_jobs,
            {restore_hires} AS restore_hires,
            {hire_count_sql("true")} AS hires,
            {hire_count_sql(f"NOT {has_department}")} AS no_department,
            {hire_count_sql(f"NOT {has_job}")} AS no_job,
            {hire_count_sql(f"NOT ({has_department} AND {has_job})")} AS orphans)"""

    outcomes = ", ".join(
        outcome_sql(*scenario) for scenario in product((False, True), repeat=3)
    )
    return pair_counts.selectExpr(f"array({outcomes}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def ids_beyond_32_bits(stored: Mapping[Table, DataFrame]) -> DataFrame:
    """Find every integer in the given tables that would overflow a snapshot with 32-bit ids."""

    def out_of_range_sql(column: str) -> str:
        return f"{column} NOT BETWEEN {INT32_MIN} AND {INT32_MAX}"

    def find_overflows(table: Table, df: DataFrame) -> DataFrame:
        bigint_columns = [
            name for name, data_type in table.types.items() if data_type == "bigint"
        ]
        # Filter before unpivoting so Parquet can skip row groups whose min/max are within range.
        overflow_rows = df.filter(
            " OR ".join(out_of_range_sql(name) for name in bigint_columns)
        )
        values = overflow_rows.unpivot("id", bigint_columns, "column_name", "bad_value")
        return values.filter(out_of_range_sql("bad_value"))

    return union_tables(
        {table: find_overflows(table, df) for table, df in stored.items()}
    )


def id_gaps(hires: DataFrame, snapshot_hires: DataFrame) -> DataFrame:
    """Find gaps between stored hire ids and count the missing ids present in a snapshot."""
    stored_ids = hires.selectExpr("id AS position", "id AS mark")
    all_ids = union_all(stored_ids, snapshot_hires.selectExpr("id AS position"))
    # Keep stored ids that end a gap and snapshot ids that fall within one.
    gap_rows = with_previous_max(all_ids).filter(
        "position > previous AND (mark IS NULL OR try_subtract(position, 1) > previous)"
    )
    return (
        gap_rows.groupBy("previous")
        .agg(F.expr("max(mark) AS next"), F.expr("count_if(mark IS NULL) AS in_backup"))
        .filter("next IS NOT NULL")
        .selectExpr(
            "previous + 1 AS first_missing", "next - 1 AS last_missing", "in_backup"
        )
    )
