"""Hiring reports.

Every report aggregates hires by integer ids before joining the names. The hire rows are therefore
scanned but never shuffled, and data skew towards one department adds no cost.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.datetimes import hire_day, utc_date, wall_day
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.operators.frames import array_sum, sum_columns, union_all
from hireledger.schemas import DEPARTMENTS, HIRES, JOBS, Catalog

REPORT_YEAR = 2021
QUARTERS = ("q1", "q2", "q3", "q4")
PAIR = ("department", "job")

Clock = Literal["utc", "local"]
_DAY_EXTRACTORS = {"utc": hire_day, "local": wall_day}


def prefilter_by_years(hires: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Keep hires that may fall in ``first_year`` to ``last_year``, using string comparison only.

    A UTC offset shifts a hire by less than a day, and ISO dates sort lexicographically. The filter
    is pushed down to the Parquet scan, which skips the row groups of other years.
    """
    lower_bounded = hires.filter(f"datetime >= '{first_year - 1:04d}-12-31'")
    return (
        lower_bounded.filter(f"datetime < '{last_year + 1:04d}-01-02'")
        if last_year < 9999
        else lower_bounded
    )


def filter_dated_hires(
    hires: DataFrame, years: tuple[int, int] | None = None, clock: Clock = "utc"
) -> DataFrame:
    """Keep hires with a hire time, within ``years`` (first, last) if given, and add ``hire_day``.

    With the UTC clock, hires partitioned by year use partition pruning and need no parsing.
    """
    if clock not in _DAY_EXTRACTORS:
        raise ValueError(f"unknown clock: {clock} (expected utc or local)")
    if clock == "utc" and "hire_year" in hires.columns:
        year_predicate = (
            "BETWEEN {:d} AND {:d}".format(*years) if years else "IS NOT NULL"
        )
        return hires.filter(f"hire_year {year_predicate}").withColumn(
            "hire_day", utc_date("hired_at")
        )

    day = _DAY_EXTRACTORS[clock]("datetime")
    if years is None:
        return with_pushdown_barrier(hires, hire_day=day).filter("hire_day IS NOT NULL")
    dated_hires = with_pushdown_barrier(prefilter_by_years(hires, *years), hire_day=day)
    return dated_hires.filter("year(hire_day) BETWEEN {:d} AND {:d}".format(*years))


def join_catalog_name(df: DataFrame, catalog: Catalog, entries: DataFrame) -> DataFrame:
    """Add the name of each row's department or job. Rows with an unknown id are dropped."""
    return df.join(
        entries.selectExpr(f"id AS {catalog.key}", catalog.label), catalog.key
    )


def join_catalog_names(
    df: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Add ``department`` and ``job``. Rows with an unknown id are dropped."""
    return join_catalog_name(
        join_catalog_name(df, DEPARTMENTS, departments), JOBS, jobs
    )


def hire_details(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return the hires with department and job names after the corresponding ids."""
    extra_columns = (name for name in hires.columns if name not in HIRES.columns)
    return join_catalog_names(hires, departments, jobs).select(
        "id",
        "name",
        "datetime",
        "department_id",
        "department",
        "job_id",
        "job",
        *extra_columns,
    )


def quarterly_counts_by_id(
    dated_hires: DataFrame, group_cols: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Sum ``weight`` into ``q1`` to ``q4`` per ``group_cols``, department id and job id.

    Expects the output of ``filter_dated_hires``.
    """
    quarter_aggs = (
        F.expr(f"sum(IF(quarter(hire_day) = {quarter}, {weight}, 0)) AS {name}")
        for quarter, name in enumerate(QUARTERS, start=1)
    )
    return dated_hires.groupBy(*group_cols, "department_id", "job_id").agg(
        *quarter_aggs
    )


def quarterly_counts_by_name(
    counts_by_id: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Regroup ``quarterly_counts_by_id`` by name, dropping unknown ids and merging equal names."""
    return (
        join_catalog_names(counts_by_id, departments, jobs)
        .groupBy(*group_cols, *PAIR)
        .agg(*sum_columns(QUARTERS))
    )


def quarter_report(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int,
    clock: Clock = "utc",
) -> DataFrame:
    """Return the rows of ``hires_by_quarter`` unsorted, for further processing."""
    counts_by_id = quarterly_counts_by_id(
        filter_dated_hires(hires, (year, year), clock)
    )
    return quarterly_counts_by_name(counts_by_id, departments, jobs)


def hires_by_quarter(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
    clock: Clock = "utc",
) -> DataFrame:
    """Count a year's hires per quarter, grouped and sorted by department and job.

    Equal names with different ids are merged. ``clock`` is ``utc`` to apply each hire's offset, or
    ``local`` to use the date as written.
    """
    return quarter_report(hires, departments, jobs, year, clock).orderBy(*PAIR)


def hires_by_quarter_all_years(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Build the quarterly report for every year in a single scan."""
    dated_hires = filter_dated_hires(hires).withColumn("hire_year", F.year("hire_day"))
    return quarterly_counts_by_name(
        quarterly_counts_by_id(dated_hires, ["hire_year"]),
        departments,
        jobs,
        ["hire_year"],
    )


def hiring_totals(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the quarterly report with subtotals per department and per job, and a grand total."""
    pair_counts = quarter_report(hires, departments, jobs, year)
    # An all-null placeholder row makes the cube emit a grand total even when there are no hires.
    placeholder = hires.sparkSession.range(1).selectExpr(
        "CAST(NULL AS STRING) AS department"
    )
    level = F.expr(
        "elt(int(grouping_id()) + 1, 'pair', 'department', 'job', 'all') AS level"
    )
    cube = (
        union_all(pair_counts, placeholder)
        .cube(*PAIR)
        .agg(level, *sum_columns(QUARTERS))
    )
    return cube.filter(
        "level = 'all' OR coalesce(department, job) IS NOT NULL"
    ).selectExpr("level", *PAIR, *QUARTERS, f"{' + '.join(QUARTERS)} AS total")


def top_jobs_per_department(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
    k: int = 3,
) -> DataFrame:
    """Return each department's top ``k`` jobs by hire count, with their share of its hires."""
    pair_counts = quarter_report(hires, departments, jobs, year).selectExpr(
        *PAIR, f"{' + '.join(QUARTERS)} AS hired"
    )
    # Aggregate totals separately, so the ranking window can be limited to k before its shuffle.
    totals = pair_counts.groupBy("department").agg(F.expr("sum(hired) AS all_hired"))
    rank = "row_number() OVER (PARTITION BY department ORDER BY hired DESC, job) AS job_rank"
    top_jobs = pair_counts.selectExpr("*", rank).filter(f"job_rank <= {k:d}")
    return top_jobs.join(totals, "department").selectExpr(
        *top_jobs.columns, "hired / all_hired AS share"
    )


def hires_per_department(
    hires: DataFrame, year: int, clock: Clock = "utc"
) -> DataFrame:
    """Return ``id, hired`` for every department id, known or not, with a hire in ``year``."""
    dated_hires = filter_dated_hires(hires, (year, year), clock)
    return dated_hires.groupBy(F.expr("department_id AS id")).agg(
        F.expr("count(*) AS hired")
    )


def with_average(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """Return every department with its ``hired`` from ``counts`` and the overall ``average``."""
    all_departments = departments.join(counts, "id", "left").selectExpr(
        "id", "department", "coalesce(hired, 0) AS hired"
    )
    return all_departments.withColumn(
        "average", all_departments.selectExpr("avg(hired)").scalar()
    )


def filter_above_average(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the departments whose ``hired`` in ``counts`` is strictly above the average."""
    return with_average(counts, departments).filter("hired > average").drop("average")


def sort_by_hires_desc(counts: DataFrame) -> DataFrame:
    """Sort departments by ``hired`` descending, breaking ties by id."""
    return counts.orderBy(F.desc("hired"), "id")


def department_hire_counts(
    hires: DataFrame,
    departments: DataFrame,
    year: int = REPORT_YEAR,
    clock: Clock = "utc",
) -> DataFrame:
    """Return every department's hire count for a year, including zeros, alongside the average."""
    return with_average(hires_per_department(hires, year, clock), departments)


def departments_above_average(
    hires: DataFrame,
    departments: DataFrame,
    year: int = REPORT_YEAR,
    clock: Clock = "utc",
) -> DataFrame:
    """Return the departments that hired more than the average, most hires first.

    Departments without hires count as 0, since omitting them would inflate the average.
    """
    return sort_by_hires_desc(
        filter_above_average(hires_per_department(hires, year, clock), departments)
    )


def above_average_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each year's above-average departments with their ``streak`` of consecutive years."""
    counts = (
        filter_dated_hires(hires)
        .groupBy(F.expr("year(hire_day) AS hire_year"), F.expr("department_id AS id"))
        .agg(F.expr("count(*) AS hired"))
        .join(departments, "id")
    )
    department_count = departments.selectExpr("count(*)").scalar()
    averages = counts.groupBy("hire_year").agg(
        (F.sum("hired") / department_count).alias("average")
    )
    above_average = counts.join(averages, "hire_year").filter("hired > average")

    window = Window.partitionBy("id").orderBy("hire_year")
    is_consecutive = F.lag("hire_year").over(window).eqNullSafe(F.expr("hire_year - 1"))
    with_streak_start = above_average.withColumn(
        "start", F.when(~is_consecutive, F.col("hire_year"))
    )
    streak = F.col("hire_year") - F.max("start").over(window) + 1
    return with_streak_start.select(
        "hire_year", "id", "department", "hired", "average", streak.alias("streak")
    )


def period_counts(
    hires: DataFrame,
    departments: DataFrame,
    first_year: int,
    last_year: int,
    per_year: int,
) -> DataFrame:
    """Return ``department_id, counts`` for every department, with an array of hires per period.

    Each year from ``first_year`` to ``last_year`` is split into ``per_year`` periods: 4 or 12. With
    a department's whole series in one row, trends need neither a calendar join nor a window.
    """
    period = f"((year(hire_day) - {first_year:d}) * 12 + month(hire_day) - 1) DIV {12 // per_year}"
    periods = range((last_year - first_year + 1) * per_year)
    counts_sql = ", ".join(f"count_if(period = {index})" for index in periods)
    counts = (
        filter_dated_hires(hires, (first_year, last_year))
        .selectExpr("department_id AS id", f"{period} AS period")
        .groupBy("id")
        .agg(F.expr(f"array({counts_sql}) AS counts"))
    )
    return departments.join(counts, "id", "left").selectExpr(
        "id AS department_id",
        f"coalesce(counts, array_repeat(0L, {len(periods)})) AS counts",
    )


def monthly_hiring_trend(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly hires per department, with a running total and three-month moving average."""
    months = period_counts(hires, departments, year - 1, year, per_year=12).selectExpr(
        "*", "explode(sequence(1, 12)) AS hire_month"
    )
    return months.selectExpr(
        "department_id",
        "hire_month",
        "element_at(counts, 12 + hire_month) AS hired",
        f"{array_sum('slice(counts, 13, hire_month)')} AS year_to_date",
        f"{array_sum('slice(counts, 10 + hire_month, 3)')} / 3 AS three_month_average",
    )


def year_over_year_hires(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare each department's quarterly hires with the same quarter of the previous year."""
    quarters = period_counts(hires, departments, year - 1, year, per_year=4).selectExpr(
        "*", "explode(sequence(1, 4)) AS hire_quarter"
    )
    comparison = quarters.selectExpr(
        "department_id",
        "hire_quarter",
        "element_at(counts, 4 + hire_quarter) AS hired",
        "element_at(counts, hire_quarter) AS hired_before",
    )
    return comparison.selectExpr(
        "*", "try_divide(hired - hired_before, hired_before) AS growth"
    )
