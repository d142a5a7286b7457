"""Reports on the stored hires."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs import publishing
from hireledger.plans import reports
from hireledger.plans.reports import REPORT_YEAR
from hireledger.schemas import HIRES
from hireledger.sources.dataset import Dataset


def hires_by_quarter(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count a year's hires per department, job and UTC quarter, sorted by name."""
    data = Dataset(spark, data_dir)
    return reports.hires_by_quarter(data.hires, data.departments, data.jobs, year)


def hires_by_quarter_local(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the quarterly report using each record's local date, ignoring its UTC offset."""
    data = Dataset(spark, data_dir)
    return reports.hires_by_quarter(
        data.hires, data.departments, data.jobs, year, "local"
    )


def hires_by_quarter_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly report for every year in the data."""
    data = Dataset(spark, data_dir)
    return reports.hires_by_quarter_all_years(data.hires, data.departments, data.jobs)


def hiring_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the quarterly report with subtotals per department and job, and a grand total."""
    data = Dataset(spark, data_dir)
    return reports.hiring_totals(data.hires, data.departments, data.jobs, year)


def top_jobs_per_department(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Return each department's top ``k`` jobs by hire count, with their share of its hires."""
    data = Dataset(spark, data_dir)
    return reports.top_jobs_per_department(
        data.hires, data.departments, data.jobs, year, k
    )


def department_hire_counts(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each department's hire count for a year, with the average across all departments."""
    data = Dataset(spark, data_dir)
    return reports.department_hire_counts(data.hires, data.departments, year)


def departments_above_average(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments with above-average hires in a UTC year, by descending hire count."""
    data = Dataset(spark, data_dir)
    return reports.departments_above_average(data.hires, data.departments, year)


def departments_above_average_local(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments with above-average hires, using each record's local date."""
    data = Dataset(spark, data_dir)
    return reports.departments_above_average(
        data.hires, data.departments, year, "local"
    )


def above_average_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's above-average departments, with their streak of consecutive years."""
    data = Dataset(spark, data_dir)
    return reports.above_average_by_year(data.hires, data.departments)


def monthly_hiring_trend(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count monthly hires per department, with a running total and three-month moving average."""
    data = Dataset(spark, data_dir)
    return reports.monthly_hiring_trend(data.hires, data.departments, year)


def year_over_year_hires(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count hires per department and quarter, with year-over-year growth."""
    data = Dataset(spark, data_dir)
    return reports.year_over_year_hires(data.hires, data.departments, year)


def publish_hires_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hires partitioned by year, with a parsed hire timestamp, and read them back."""
    store = Dataset(spark, data_dir).working_copy()
    publishing.publish_hires_by_year(store)
    return store.read(publishing.HIRES_BY_YEAR)


def hires_by_quarter_published(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish hires partitioned by year, then build the quarterly report from one partition."""
    data = Dataset(spark, data_dir)
    published_hires = publish_hires_by_year(spark, data_dir)
    return reports.hires_by_quarter(published_hires, data.departments, data.jobs, year)


def refresh_quarter_report(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Save the snapshot's quarterly report, then refresh it incrementally with later changes."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    previous_hires = data.backup(HIRES)
    catalogs = data.departments, data.jobs
    publishing.save_quarter_report(store, previous_hires, *catalogs, year)
    publishing.refresh_quarter_report(
        store, previous_hires, data.hires, *catalogs, year
    )
    return store.read(publishing.quarter_report_table(year))
