"""Derived tables for downstream readers: hires partitioned by year and quarterly reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.datetimes import hire_time, utc_date
from hireledger.operators.changes import changed_hires
from hireledger.plans.reports import (
    PAIR,
    QUARTERS,
    REPORT_YEAR,
    filter_dated_hires,
    prefilter_by_years,
    quarter_report,
    quarterly_counts_by_id,
    quarterly_counts_by_name,
)
from hireledger.schemas import HIRES, Table
from hireledger.storage.store import Store

HIRES_BY_YEAR = Table(
    "hires_by_year",
    f"{HIRES.schema}, hired_at timestamp, hire_year int",
    ("hire_year",),
)

QUARTER_COLUMNS = ", ".join(f"{name} bigint" for name in QUARTERS)
REPORT_COLUMNS = f"department string, job string, {QUARTER_COLUMNS}"


def quarter_report_table(year: int = REPORT_YEAR) -> Table:
    """Return the table definition for the saved quarterly report of ``year``."""
    return Table(
        f"quarter_report_{year}", f"{REPORT_COLUMNS}, delta bigint, changed boolean"
    )


def publish_hires_by_year(store: Store) -> int:
    """Overwrite ``HIRES_BY_YEAR`` with all hires and their parsed times, partitioned by UTC year.

    Hires without a hire time go to the null partition. Each task writes its own rows for every
    year, which avoids a shuffle and skew from large years. Returns the number of hires.
    """
    with store.load() as load:
        timestamped_df = load.read(HIRES).withColumn("hired_at", hire_time("datetime"))
        with_year_df = timestamped_df.withColumn(
            "hire_year", F.year(utc_date("hired_at"))
        )
        row_count = load.replace(HIRES_BY_YEAR, with_year_df)["rows"]
        load.report(HIRES_BY_YEAR, published=row_count)
    return row_count


def save_quarter_report(
    store: Store,
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
) -> None:
    """Write the quarterly report of ``hires`` to ``quarter_report_table(year)``."""
    report_df = quarter_report(hires, departments, jobs, year)
    with store.load() as load:
        load.replace(
            quarter_report_table(year),
            report_df.selectExpr("*", "0L AS delta", "false AS changed"),
        )


def refresh_quarter_report(
    store: Store,
    old_hires: DataFrame,
    new_hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
) -> None:
    """Incrementally update the report saved for ``old_hires`` to reflect ``new_hires``.

    Only changed hires are date-parsed and counted: the old version as -1, the new one as +1. The
    inputs can therefore be full tables or just the affected rows. Each report row records the
    net change in its total (``delta``) and whether any quarterly count changed (``changed``).
    """
    changes_df = changed_hires(
        prefilter_by_years(old_hires, year, year),
        prefilter_by_years(new_hires, year, year),
    )
    signed_df = changes_df.selectExpr("stack(2, -1, before, 1, after) AS (sign, hire)")
    dated_df = filter_dated_hires(signed_df.select("sign", "hire.*"), (year, year))
    deltas_df = quarterly_counts_by_name(
        quarterly_counts_by_id(dated_df, weight="sign"), departments, jobs
    )
    delta_cols = [f"move_{name}" for name in QUARTERS]

    with store.load() as load:
        saved_df = load.read(quarter_report_table(year)).select(*PAIR, *QUARTERS)
        joined_df = saved_df.join(
            deltas_df.toDF(*PAIR, *delta_cols), list(PAIR), "full"
        ).fillna(0)
        refreshed_df = joined_df.selectExpr(
            *PAIR,
            *(
                f"{name} + {delta_col} AS {name}"
                for name, delta_col in zip(QUARTERS, delta_cols)
            ),
            f"{' + '.join(delta_cols)} AS delta",
            f"{' OR '.join(f'{delta_col} != 0' for delta_col in delta_cols)} AS changed",
        )
        load.replace(quarter_report_table(year), refreshed_df)
