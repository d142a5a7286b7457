"""Forecasts, suggestions and proposed corrections, learned from the stored hires."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.plans import job_titles, models, repairs, reports
from hireledger.plans.reports import REPORT_YEAR
from hireledger.schemas import HIRES, JOBS
from hireledger.sources.dataset import Dataset


def forecast_department_hires(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR + 1
) -> DataFrame:
    """Forecast each department's quarterly hires from the previous four years."""
    data = Dataset(spark, data_dir)
    return models.forecast_department_hires(data.hires, data.departments, year)


def suggest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely department for each feed record from its job and month."""
    data = Dataset(spark, data_dir)
    return models.suggest_departments(
        data.feed, data.departments, data.jobs, data.hires
    )


def cluster_departments_by_season(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Cluster departments by their monthly hiring patterns."""
    data = Dataset(spark, data_dir)
    return models.cluster_departments_by_season(data.hires, data.departments, k)


def standardize_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every job title in the store, the export and the requests to a canonical title."""
    data = Dataset(spark, data_dir)
    title_counts = job_titles.count_title_mentions(
        data.jobs, data.export(JOBS), data.requests, data.hires
    )
    return job_titles.build_title_mapping(title_counts)


def hires_by_quarter_standardized(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the quarterly report with canonical job titles, so misspellings don't split groups."""
    data = Dataset(spark, data_dir)
    jobs = job_titles.with_standard_titles(
        data.jobs, standardize_job_titles(spark, data_dir)
    )
    return reports.hires_by_quarter(data.hires, data.departments, jobs, year)


def repair_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for rejected hires from the export, the feed and the reject log."""
    data = Dataset(spark, data_dir)
    catalogs = data.departments, data.jobs
    rejected = repairs.find_rejected_records(
        data.export(HIRES), data.feed, data.reject_log, *catalogs
    )
    return repairs.propose_repairs(rejected, *catalogs, data.hires)
