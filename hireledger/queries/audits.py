"""Audits of the stored tables and of the reject log."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs.recovery import retry_rejects
from hireledger.plans import log_audits, people, store_audits
from hireledger.plans.reports import REPORT_YEAR
from hireledger.schemas import CATALOGS, HIRES
from hireledger.sources.dataset import Dataset


def orphan_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hires whose department or job is missing, and flag those recoverable from snapshots."""
    dataset = Dataset(spark, data_dir)
    snapshots = (dataset.backup(catalog) for catalog in CATALOGS)
    return store_audits.orphan_hires(
        dataset.hires, dataset.departments, dataset.jobs, *snapshots
    )


def report_coverage(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile each department's stored hires with the quarterly report, by exclusion reason."""
    dataset = Dataset(spark, data_dir)
    return store_audits.report_coverage(
        dataset.hires, dataset.departments, dataset.jobs, year
    )


def zone_shifted_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hires whose quarter differs between the UTC and local-time reports."""
    return store_audits.zone_shifted_hires(Dataset(spark, data_dir).hires)


def catalog_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or near-duplicate department and job names, which reports merge or split."""
    dataset = Dataset(spark, data_dir)
    return store_audits.catalog_name_collisions(dataset.tables(CATALOGS), dataset.hires)


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between stored hire ids and count the missing ids present in the snapshot."""
    dataset = Dataset(spark, data_dir)
    return store_audits.id_gaps(dataset.hires, dataset.backup(HIRES))


def duplicate_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people stored under multiple ids, who are double-counted in every report."""
    return people.duplicate_hires(Dataset(spark, data_dir).hires)


def similar_hire_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: same day, department and job, with names one edit apart."""
    return people.similar_hire_names(Dataset(spark, data_dir).hires)


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hire names in each department, per year and overall."""
    return people.approx_distinct_names(Dataset(spark, data_dir).hires)


def reject_reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged rejects per month, table and rule, including malformed log lines."""
    return log_audits.reject_reasons_by_month(Dataset(spark, data_dir).reject_log)


def unresolved_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected hire ids that are still not stored, with their latest rejection reason."""
    dataset = Dataset(spark, data_dir)
    return log_audits.unresolved_rejects(dataset.reject_log, dataset.hires)


def retry_logged_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry hires from the reject log, store those that now pass, and report why the rest fail."""
    dataset = Dataset(spark, data_dir)
    with dataset.working_copy().load() as load:
        result = retry_rejects(load, dataset.reject_log)
    return result.verdicts.selectExpr(
        "line_no", "stored", "IF(stored, id, NULL) AS id", "reason"
    )
