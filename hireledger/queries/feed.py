"""Queries that validate, profile and ingest the hire feed."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs.ingest import ingest_feed
from hireledger.operators.id_filter import ID_FILTER, build_id_filter, probe_id_filter
from hireledger.plans import feed_quality, people
from hireledger.schemas import HIRES
from hireledger.sources.dataset import Dataset


def validate_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run feed ingestion and return each record's status and first reject reason."""
    data = Dataset(spark, data_dir)
    return feed_quality.validate_hires(
        data.feed, data.departments, data.jobs, data.hires
    )


def ingest_hire_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed as one batch and return the inserted hires."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    with store.load() as load:
        ingest_feed(load, data.feed)
    return store.read(HIRES, "seq").filter("seq IS NOT NULL")


def hire_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid field of each record, so senders can fix all errors at once."""
    data = Dataset(spark, data_dir)
    return feed_quality.hire_field_faults(data.feed, data.departments, data.jobs)


def parse_hire_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each datetime and parse it into the UTC and local times used by reports."""
    return feed_quality.parse_hire_datetimes(Dataset(spark, data_dir).feed)


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department and job ids referenced by the feed but missing from the catalogs."""
    data = Dataset(spark, data_dir)
    return feed_quality.unknown_references(data.feed, data.departments, data.jobs)


def existing_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify valid records whose id is already stored as identical resends or conflicts."""
    data = Dataset(spark, data_dir)
    return feed_quality.existing_id_conflicts(
        data.feed, data.departments, data.jobs, data.hires
    )


def repeated_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids shared by multiple valid records, with the number of distinct versions."""
    data = Dataset(spark, data_dir)
    return feed_quality.repeated_feed_ids(data.feed, data.departments, data.jobs)


def feed_batch_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry-run counts of inserted, invalid, duplicate and redelivered records per batch."""
    data = Dataset(spark, data_dir)
    return feed_quality.feed_batch_counters(
        data.feed, data.departments, data.jobs, data.hires
    )


def high_reject_batches(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Return batches with a high z-score for invalid records, which suggests a faulty sender."""
    data = Dataset(spark, data_dir)
    return feed_quality.high_reject_batches(
        data.feed, data.departments, data.jobs, threshold
    )


def late_hires_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving hires that restate each quarter after it has ended."""
    data = Dataset(spark, data_dir)
    return feed_quality.late_hires_by_quarter(
        data.feed, data.departments, data.jobs, data.hires
    )


def profile_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five raw fields: null, blank, malformed and distinct counts, and max length."""
    return feed_quality.profile_feed_fields(Dataset(spark, data_dir).feed)


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent malformed values, which are usually a sender's defaults."""
    return feed_quality.approx_frequent_bad_values(Dataset(spark, data_dir).feed)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from hire time to record arrival, per month."""
    return feed_quality.approx_arrival_lag(Dataset(spark, data_dir).feed)


def hire_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records linked by id or person to find resends, corrections and incorrect ids."""
    return people.hire_identity_clusters(Dataset(spark, data_dir).feed)


def known_id_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a compact membership filter of stored ids and check feed ids using only the filter."""
    data = Dataset(spark, data_dir)
    store = data.working_copy()
    with store.load() as load:
        load.replace(ID_FILTER, build_id_filter(load.read(HIRES)))
    return probe_id_filter(
        feed_quality.extract_feed_ids(data.feed), store.read(ID_FILTER)
    )
