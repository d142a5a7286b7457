"""Lightweight hiring models, each fitted on counts aggregated in a single pass over the hires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.datetimes import hire_day
from hireledger.operators.kmeans import kmeans
from hireledger.operators.skew import broadcast_if_few
from hireledger.operators.validation import with_id_checks
from hireledger.plans.reports import (
    REPORT_YEAR,
    filter_dated_hires,
    period_counts,
    join_catalog_names,
)
from hireledger.session import materialize

# Prior standard deviation of a department's yearly growth rate. The fitted trend is shrunk towards
# zero when count noise is large relative to this prior.
_GROWTH_SPREAD = 0.3
# Pseudocount per quarter, which smooths a small department's seasonality towards uniform.
_QUARTER_PRIOR = 2
# Weight of a department's monthly distribution against a uniform one in suggestions. It is small
# because the job is far more predictive than the month, and a bulk import can mimic seasonality.
_SEASON_WEIGHT = 0.05
# Weight of the seasonal naive forecast (last year's counts), in case seasonality has shifted.
_REPEAT_WEIGHT = 0.25
# A bulk import with one placeholder date looks like a seasonal spike. In the fit, a count's weight
# is halved when it deviates from its quarter's median by this multiple of (median + count noise).
_OUTLIER_SCALE = 2


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, number) -> total + number)"


def _weighted_sum(value: str, condition: str) -> str:
    """Build SQL that sums ``weights`` times ``value`` over periods matching ``condition``."""
    return _array_sum(
        f"transform(weights, (weight, period) -> IF({condition}, weight * {value}, 0))"
    )


def _with_robust_fit(series: DataFrame, years: int) -> DataFrame:
    """Decompose the quarterly counts in ``past`` into ``yearly`` totals times seasonal ``shares``.

    Runs one step of reweighted least squares, initialized with the median of each quarter.
    """
    sorted_counts = "array_sort(filter(past, (hired, period) -> period % 4 = quarter))"
    median = (
        f"({sorted_counts}[{(years - 1) // 2}] + {sorted_counts}[{years // 2}]) / 2"
    )
    baseline = "medians[period % 4]"
    residual = f"(hired - {baseline}) / ({_OUTLIER_SCALE} * ({baseline} + 3 * sqrt({baseline} + 1)))"
    in_quarter = "period % 4 = quarter"
    in_year = "period DIV 4 = year"
    mean = f"{_weighted_sum('past[period]', in_quarter)} / {_weighted_sum('1', in_quarter)}"
    weighted_share = _weighted_sum("shares[period % 4]", in_year)
    total = f"{_weighted_sum('past[period]', in_year)} / {weighted_share}"
    steps = {
        "medians": f"transform(sequence(0, 3), quarter -> {median})",
        "weights": f"transform(past, (hired, period) -> 1 / (1 + pow({residual}, 4)))",
        "seasons": f"transform(sequence(0, 3), quarter -> {years} * {mean} + {_QUARTER_PRIOR})",
        "shares": f"transform(seasons, season -> season / {_array_sum('seasons')})",
        "yearly": f"transform(sequence(0, {years - 1}), year -> {total})",
    }
    for name, step in steps.items():
        series = series.withColumn(name, F.expr(step))
    return series


def _with_level(series: DataFrame, years: int) -> DataFrame:
    """Add ``level``, next year's expected hire count, based on the ``yearly`` totals.

    The least-squares slope is shrunk according to its noise. The level averages two extrapolations
    of that trend: one from the mean of all years and one from the last year alone.
    """
    sum_of_squares = years * (years**2 - 1) / 12
    moment = _array_sum(
        f"transform(yearly, (hired, year) -> hired * (year - {(years - 1) / 2}D))"
    )
    mean = F.expr(_array_sum("yearly")) / years
    slope = F.expr(moment) / sum_of_squares
    signal_to_noise = _GROWTH_SPREAD**2 * sum_of_squares * mean
    trend = slope * signal_to_noise / (signal_to_noise + 1)
    level_from_mean = mean + trend * (years + 1) / 2
    level_from_last_year = F.element_at("yearly", -1) + trend
    return series.withColumn(
        "level", F.greatest((level_from_mean + level_from_last_year) / 2, F.lit(0.0))
    )


def forecast_department_hires(
    hires: DataFrame,
    departments: DataFrame,
    year: int = REPORT_YEAR + 1,
    history: int = 4,
) -> DataFrame:
    """Forecast each department's hires per quarter of ``year``, alongside the ``actual`` count.

    The annual total comes from a robust trend over the previous ``history`` years and is split
    across quarters using the department's seasonality over those years.
    """
    if history < 2:
        raise ValueError("a trend needs at least two years of history")
    series = period_counts(hires, departments, year - history, year, per_year=4)
    series = series.selectExpr("*", f"slice(counts, 1, {4 * history}) AS past")
    quarters = _with_level(_with_robust_fit(series, history), history).selectExpr(
        "*", "posexplode(slice(counts, -4, 4)) AS (quarter, actual)"
    )
    # Fall back to last year's count where the model fits it poorly, e.g. for a new department.
    last_count, fit_weight = (
        F.expr(f"element_at({name}, quarter - 4)") for name in ("past", "weights")
    )
    forecast = last_count + (1 - _REPEAT_WEIGHT) * fit_weight * (
        F.expr("level * shares[quarter]") - last_count
    )
    return quarters.select(
        "department_id",
        F.expr("quarter + 1 AS hire_quarter"),
        forecast.alias("forecast"),
        "actual",
    )


def _monthly_array_sql(weight: str) -> str:
    monthly_sums = (
        f"sum(IF(hire_month = {month}, {weight}, 0))" for month in range(1, 13)
    )
    return f"array({', '.join(monthly_sums)}) AS months"


def _with_hire_month(hires: DataFrame) -> DataFrame:
    """Add the UTC month of the hire time, or 0 if there is none."""
    return hires.withColumn(
        "hire_month", F.coalesce(F.month(hire_day("datetime")), F.lit(0))
    )


def _top_scoring_department(scores: DataFrame, *keys: str) -> DataFrame:
    """Return the department with the highest ``score`` per ``keys`` and its share of the total."""
    # Decimal sums are exact, so the share doesn't depend on row order.
    decimal_scores = scores.withColumn(
        "score", F.expr("CAST(score AS DECIMAL(28, 14))")
    )
    return decimal_scores.groupBy(*keys).agg(
        F.expr(
            """struct(min(struct(-score, department_id)).department_id AS suggested_id,
                      double(max(score)) / double(sum(score)) AS confidence) AS likeliest"""
        )
    )


class DepartmentModel:
    """Naive Bayes classifier fitted on the stored hires whose department and job exist.

    Scores each department by how often it filled a job, weighted by its monthly seasonality.
    """

    def __init__(self, hires: DataFrame, departments: DataFrame, jobs: DataFrame):
        counts = (
            _with_hire_month(hires)
            .groupBy("department_id", "job_id", "hire_month")
            .count()
        )
        self._counts = materialize(
            join_catalog_names(counts, departments, jobs).select(*counts.columns)
        )

    def with_likeliest(self, records: DataFrame) -> DataFrame:
        """Add the ``likeliest`` prediction to records that have ``job_id_value`` and ``datetime``.

        It is a struct of ``suggested_id`` and ``confidence``, or null if the job was never filled.
        """
        job_counts = self._counts.groupBy("department_id", "job_id").agg(
            F.expr("sum(count) AS filled")
        )
        monthly_counts = self._counts.groupBy("department_id").agg(
            F.expr(_monthly_array_sql("count")),
            F.expr("sum(IF(hire_month > 0, count, 0)) AS dated"),
        )
        lift = "coalesce(try_divide(12 * n, dated), 1)"
        seasonality = f"transform(months, n -> 1 + {_SEASON_WEIGHT}D * ({lift} - 1))"
        scores = (
            job_counts.join(monthly_counts, "department_id")
            .selectExpr(
                "*",
                f"posexplode(array_prepend({seasonality}, 1D)) AS (hire_month, likelihood)",
            )
            .selectExpr("*", "job_id AS job_id_value", "filled * likelihood AS score")
        )
        join_keys = ["job_id_value", "hire_month"]
        predictions = broadcast_if_few(
            materialize(_top_scoring_department(scores, *join_keys))
        )
        joined = _with_hire_month(records).join(predictions, join_keys, "left")
        return joined.select(*records.columns, "likeliest")

    def largest(self) -> Column:
        """Return the fallback ``likeliest`` struct: the department with the most hires."""
        hire_counts = self._counts.groupBy("department_id").agg(
            F.expr("sum(count) AS score")
        )
        return _top_scoring_department(hire_counts).scalar()


def suggest_departments(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame
) -> DataFrame:
    """Return the predicted and given department (if any) for each feed record with a known job."""
    records = (
        with_id_checks(feed, departments, jobs)
        .filter("job_known")
        .selectExpr(
            "seq",
            "job_id_value",
            "datetime",
            "IF(department_known, department_id_value, NULL) AS given_id",
        )
        .distinct()
    )
    model = DepartmentModel(hires, departments, jobs)
    return (
        model.with_likeliest(records)
        .withColumn("likeliest", F.coalesce("likeliest", model.largest()))
        .select("seq", "likeliest.*", "given_id")
        .filter("suggested_id IS NOT NULL")
    )


def cluster_departments_by_season(
    hires: DataFrame, departments: DataFrame, k: int = 4
) -> DataFrame:
    """Group departments into ``k`` clusters by their share of hires in each calendar month.

    ``cluster_id`` is a cluster's smallest department id and ``distance`` is to its centroid.
    """
    profiles = (
        filter_dated_hires(hires)
        .selectExpr("department_id", "month(hire_day) AS hire_month")
        .groupBy("department_id")
        .agg(F.expr("count(*) AS hires"), F.expr(_monthly_array_sql("1")))
        .join(departments.selectExpr("id AS department_id"), "department_id")
        .selectExpr(
            "department_id", "hires", "transform(months, n -> n / hires) AS profile"
        )
    )
    assignments = kmeans(materialize(profiles), k)
    # Safe to broadcast: one row per cluster, so at most k rows.
    cluster_ids = F.broadcast(
        assignments.groupBy("cluster").agg(F.expr("min(department_id) AS cluster_id"))
    )
    labeled = assignments.join(cluster_ids, "cluster")
    return labeled.select("department_id", "hires", "cluster_id", "distance")
