"""Reports that are updated incrementally by a stream.

Each report is backed by a table of additive counts. A batch commits its counts together with its
hires, so a report never misses or double-counts a hire, regardless of when the stream stops.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.datetimes import (
    SECONDS_PER_DAY,
    hire_time,
    utc_date,
    utc_hour,
)
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.jobs.publishing import QUARTER_COLUMNS, REPORT_COLUMNS
from hireledger.operators.frames import sum_columns
from hireledger.plans import reports
from hireledger.plans.reports import REPORT_YEAR
from hireledger.schemas import DEPARTMENTS, HIRES, INVALID, JOBS, Table
from hireledger.storage.store import Load, Store


class LiveReport(ABC):
    """A report that ``stream_feed`` updates with every batch."""

    counts: Table
    keys: tuple[str, ...]

    @abstractmethod
    def update(self, load: Load, validated_df: DataFrame) -> None:
        """Update the report from a batch's validation results."""

    def open(self, load: Load) -> None:
        """Initialize the report before the first batch. Does nothing by default."""

    def read(self, store: Store) -> DataFrame:
        """Read the report as of the last committed batch."""
        return store.read(self.counts)

    def _add(self, load: Load, counts_df: DataFrame) -> None:
        sum_exprs = sum_columns(
            name for name in self.counts.columns if name not in self.keys
        )
        combined_df = counts_df.unionByName(load.read(self.counts))
        load.replace(self.counts, combined_df.groupBy(*self.keys).agg(*sum_exprs))


class StoredHiresReport(LiveReport):
    """A report over the entire hires table.

    Each update aggregates only the rows appended since the previous one, by any load; a restore
    triggers a full recompute. Counts are keyed by id and joined to the current dimension tables
    to produce ``listing``.
    """

    listing: Table

    @abstractmethod
    def count(self, hires_df: DataFrame) -> DataFrame:
        """Aggregate ``hires_df`` into the increments to add to ``counts``."""

    @abstractmethod
    def present(self, load: Load, counts_df: DataFrame) -> DataFrame:
        """Build the rows of ``listing`` from the accumulated counts."""

    def open(self, load: Load) -> None:
        if not load.has(self.listing):
            self._catch_up(load)

    def update(self, load: Load, validated_df: DataFrame) -> None:
        self._catch_up(load)

    def read(self, store: Store) -> DataFrame:
        return store.read(self.listing)

    def _catch_up(self, load: Load) -> None:
        hires_df, is_incremental = load.read_new(HIRES, reader=self.counts.name)
        if not is_incremental:
            load.forget(self.counts)
        self._add(load, self.count(hires_df))
        load.replace(self.listing, self.present(load, load.read(self.counts)))


class HiresByQuarter(StoredHiresReport):
    """Quarterly hire counts by department and job for a given year."""

    keys = ("department_id", "job_id")

    def __init__(self, year: int = REPORT_YEAR):
        self.year = year
        self.counts = Table(
            f"live_quarter_counts_{year}",
            f"department_id bigint, job_id bigint, {QUARTER_COLUMNS}",
        )
        self.listing = Table(f"live_hires_by_quarter_{year}", REPORT_COLUMNS)

    def count(self, hires_df: DataFrame) -> DataFrame:
        return reports.quarterly_counts_by_id(
            reports.filter_dated_hires(hires_df, (self.year, self.year))
        )

    def present(self, load: Load, counts_df: DataFrame) -> DataFrame:
        return reports.quarterly_counts_by_name(
            counts_df, load.read(DEPARTMENTS), load.read(JOBS)
        )


class DepartmentsAboveAverage(StoredHiresReport):
    """Departments with above-average hires in a year. Any no longer above average are removed."""

    keys = ("id",)

    def __init__(self, year: int = REPORT_YEAR):
        self.year = year
        self.counts = Table(f"live_department_counts_{year}", "id bigint, hired bigint")
        self.listing = Table(
            f"live_above_average_{year}", f"{DEPARTMENTS.schema}, hired bigint"
        )

    def count(self, hires_df: DataFrame) -> DataFrame:
        return reports.hires_per_department(hires_df, self.year)

    def present(self, load: Load, counts_df: DataFrame) -> DataFrame:
        return reports.filter_above_average(counts_df, load.read(DEPARTMENTS))


class DailyHires(LiveReport):
    """Streamed hire counts by hire date; ``late`` if received over ``late_days`` days after hiring.

    Lateness is based on each record's own hire and arrival timestamps. With a watermark, a single
    record dated far in the future would mark all others as late.
    """

    keys = ("hire_day",)

    def __init__(self, late_days: int = 30):
        self.late_days = late_days
        self.counts = Table(
            f"live_daily_hires_{late_days}",
            "hire_day date, on_time bigint, late bigint",
        )

    def update(self, load: Load, validated_df: DataFrame) -> None:
        hires_df = with_pushdown_barrier(
            validated_df.filter("stored"), hired_at=hire_time("datetime")
        )
        deadline = f"timestamp_seconds(unix_seconds(hired_at) + {self.late_days * SECONDS_PER_DAY:d})"
        counts_df = hires_df.filter("hired_at IS NOT NULL").select(
            utc_date("hired_at").alias("hire_day"),
            F.expr(f"bigint(received_at <= {deadline}) AS on_time"),
            F.expr(f"bigint(received_at > {deadline}) AS late"),
        )
        self._add(load, counts_df)


class RejectRate(LiveReport):
    """Total and invalid record counts per UTC arrival hour. Records may arrive out of order."""

    keys = ("hour_start",)
    counts = Table(
        "live_reject_rate", "hour_start timestamp, record_count bigint, invalid bigint"
    )

    def update(self, load: Load, validated_df: DataFrame) -> None:
        counts_df = validated_df.select(
            utc_hour("received_at").alias("hour_start"),
            F.expr("1L AS record_count"),
            F.expr(f"bigint(outcome <=> '{INVALID}') AS invalid"),
        )
        self._add(load, counts_df)

    def read(self, store: Store) -> DataFrame:
        return (
            super()
            .read(store)
            .selectExpr("*", "invalid / record_count AS invalid_share")
        )
