"""Read-only data quality reports and dry-run ingestion results for the hire feed.

The feed has at-least-once delivery. Each function first computes the few columns it needs and then
deduplicates, so validation runs once and little data is shuffled.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.datetimes import (
    hire_day,
    hire_time,
    is_iso,
    utc_date,
    utc_month,
    utc_text,
    wall_time,
)
from hireledger.functions.rules import with_pushdown_barrier
from hireledger.functions.text import integer_value, is_blank
from hireledger.operators.admission import admit, earliest_per_new_id, id_range_filter
from hireledger.operators.changes import details_struct, differing
from hireledger.operators.frames import deduplicate_by, sum_columns, union_all
from hireledger.operators.skew import join_group_aggregates, salted_lookup_join
from hireledger.operators.validation import (
    check_hires,
    with_id_checks,
    filter_valid_hires,
)
from hireledger.schemas import CATALOGS, HIRES, INTEGER_FIELDS, STORED
from hireledger.session import materialize

_BY_SEQ = ["seq"]


def validate_hires(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return ``seq, accepted, reason`` per record, with an empty reason for accepted records."""
    checked = check_hires(feed, departments, jobs)
    outcomes = admit(
        deduplicate_by(checked.select("seq", "id", "reason"), "seq"), stored, _BY_SEQ
    )
    return outcomes.selectExpr(
        "seq", f"outcome = '{STORED}' AS accepted", "coalesce(reason, '') AS reason"
    )


@cache
def _field_errors() -> Column:
    exists_flags = {catalog.key: f"{catalog.label}_known" for catalog in CATALOGS}

    def build_error_struct(field: str) -> Column:
        error = F.when(is_blank(field), "blank")
        if field in INTEGER_FIELDS:
            error = error.when(F.isnull(f"{field}_value"), "not integer")
        if field == "datetime":
            error = error.when(~is_iso(field), "not iso")
        if field in exists_flags:
            error = error.when(~F.col(exists_flags[field]), "unknown")
        field_name = F.lit(field).alias("field")
        raw_value = F.col(field).alias("raw_value")
        return F.struct(field_name, error.alias("fault"), raw_value)

    return F.array(*(build_error_struct(field) for field in HIRES.columns))


def hire_field_faults(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return ``seq, field, fault, raw_value`` for all invalid fields, not only a record's first."""
    fields = with_id_checks(feed, departments, jobs).select(
        "seq", F.inline(_field_errors())
    )
    return fields.filter("fault IS NOT NULL").distinct()


def parse_hire_datetimes(feed: DataFrame) -> DataFrame:
    """Return each record's ISO-8601 validity flag and its UTC and wall-clock times as strings."""
    return (
        feed.select("seq", "datetime")
        .distinct()
        .select(
            "seq",
            is_iso("datetime").alias("is_iso"),
            hire_time("datetime").alias("utc_time"),
            wall_time("datetime").alias("wall_time"),
        )
        .withColumns({name: utc_text(name) for name in ("utc_time", "wall_time")})
    )


def unknown_references(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return the department and job ids referenced by the feed but missing from the catalogs."""
    missing_id_cols = [
        F.expr(f"IF({catalog.label}_known, NULL, {catalog.key}_value) AS {catalog.key}")
        for catalog in CATALOGS
    ]
    return (
        with_id_checks(feed, departments, jobs)
        .unpivot(["seq", "received_at"], missing_id_cols, "field", "missing_id")
        .filter("missing_id IS NOT NULL")
        .groupBy("field", "missing_id")
        .agg(
            F.expr("count(DISTINCT seq) AS record_count"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
    )


def existing_id_conflicts(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Classify valid records with a stored id as ``resend`` if unchanged, otherwise ``conflict``.

    The id ranges of both sides are computed first. Rows outside the other side's ranges can't match
    and are pruned before the shuffle. With increasing ids, this skips the feed's new hires and the
    older stored ones.
    """
    in_stored_range = id_range_filter(stored)
    in_feed_range = id_range_filter(extract_feed_ids(feed).filter(in_stored_range))
    valid = filter_valid_hires(feed, departments, jobs).filter(in_stored_range)
    incoming = deduplicate_by(valid.select("seq", "id", details_struct("sent")), "seq")
    existing = stored.select(*HIRES.columns).filter(in_feed_range)
    joined = salted_lookup_join(incoming, existing, ["id"], spread="seq").select(
        "*", details_struct("kept")
    )
    return joined.select(
        "seq", "id", differing("sent", "kept").alias("differing")
    ).selectExpr(
        "seq", "id", "IF(differing = '', 'resend', 'conflict') AS kind", "differing"
    )


def _records_with_unique_id(feed: DataFrame) -> DataFrame:
    """Return the ``seq`` of each record whose id appears in no other record, valid or not."""
    is_unique = "min(seq) = max(seq) AND every(seq IS NOT NULL) AS alone"
    per_id = feed.groupBy(integer_value("id")).agg(
        F.expr("min(seq) AS seq"), F.expr(is_unique)
    )
    # Prevent a broadcast: these rows are most of the feed, far more than Spark estimates.
    return per_id.filter("alone").select("seq").hint("merge")


def repeated_feed_ids(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return ids shared by valid records, with first ``seq`` and record, batch and version counts."""
    valid = filter_valid_hires(feed, departments, jobs).select(
        "seq", "id", "batch_id", details_struct("version")
    )
    # Most ids have one record. Drop those right after deduplication, while still partitioned by
    # seq, to avoid a second shuffle of their text and the expensive distinct counts.
    duplicate_candidates = materialize(
        deduplicate_by(valid, "seq").join(
            _records_with_unique_id(feed), "seq", "left_anti"
        )
    )
    return (
        join_group_aggregates(duplicate_candidates, ["id"], spread="seq")
        .groupBy("id")
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("count(*) AS record_count"),
            F.expr("count(DISTINCT batch_id) AS batch_count"),
            F.expr("count(DISTINCT version) AS versions"),
        )
    )


def feed_batch_counters(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count the records per batch that would be inserted, are invalid or have a duplicate id."""
    checked = check_hires(feed, departments, jobs).withColumn(
        "passed", F.isnull("reason")
    )
    records = deduplicate_by(checked.select("seq", "batch_id", "id", "passed"), "seq")
    accepted = earliest_per_new_id(
        records.filter("passed"), stored, _BY_SEQ, carry=["batch_id"]
    )
    counts = union_all(
        feed.selectExpr("batch_id", "1 AS delivered"),
        records.selectExpr(
            "batch_id", "int(passed) AS valid", "int(NOT passed) AS invalid"
        ),
        accepted.selectExpr("batch_id", "1 AS inserted"),
    )
    return (
        counts.groupBy("batch_id")
        .agg(*sum_columns(["delivered", "valid", "invalid", "inserted"]))
        .selectExpr(
            "batch_id",
            "inserted",
            "invalid",
            "valid - inserted AS duplicate",
            "invalid + valid - inserted AS rejected",
            "delivered - valid - invalid AS redelivered",
        )
    )


def high_reject_batches(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return batches with two or more invalid records and a binomial z-score over ``threshold``."""
    batches = (
        check_hires(feed, departments, jobs)
        .selectExpr("seq", "batch_id", "reason IS NOT NULL AS broken")
        .distinct()
        .groupBy("batch_id")
        .agg(F.expr("count(*) AS record_count"), F.expr("count_if(broken) AS invalid"))
    )
    invalid_rate = batches.selectExpr("sum(invalid) / sum(record_count)").scalar()
    z_score = "try_divide(invalid - record_count * p, sqrt(record_count * p * (1 - p))) AS z_score"
    scored = batches.withColumn("p", invalid_rate).selectExpr(*batches.columns, z_score)
    return scored.filter((F.col("z_score") > threshold) & F.expr("invalid >= 2"))


def late_hires_by_quarter(
    feed: DataFrame, departments: DataFrame, jobs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count the hires the feed would add per quarter, and those that arrive after quarter end."""
    valid = filter_valid_hires(feed, departments, jobs).withColumn(
        "hire_day", hire_day("datetime")
    )
    accepted = earliest_per_new_id(
        valid, stored, _BY_SEQ, carry=["hire_day", "received_at"]
    )
    is_late = utc_date("received_at") >= F.expr(
        "add_months(trunc(hire_day, 'quarter'), 3)"
    )
    return (
        accepted.filter("hire_day IS NOT NULL")
        .groupBy(
            F.expr("year(hire_day) AS hire_year"),
            F.expr("quarter(hire_day) AS hire_quarter"),
        )
        .agg(
            F.expr("count(*) AS hired"),
            F.count_if(is_late).alias("late"),
            F.expr("max(received_at) AS last_received"),
        )
    )


def _unpivot_fields(feed: DataFrame) -> DataFrame:
    return feed.unpivot("seq", HIRES.columns, "field", "raw_value")


@cache
def _value_status() -> Column:
    is_malformed = F.when(F.col("field") == "datetime", ~is_iso("raw_value")).when(
        F.col("field").isin(*INTEGER_FIELDS), integer_value("raw_value").isNull()
    )
    status = F.when(F.isnull("raw_value"), "null").when(is_blank("raw_value"), "blank")
    return status.when(is_malformed, "malformed").otherwise("ok")


def profile_feed_fields(feed: DataFrame) -> DataFrame:
    """Profile each raw field: null, blank, malformed, valid and distinct counts, and max length."""
    value_counts = (
        _unpivot_fields(deduplicate_by(feed, "seq"))
        .groupBy("field", "raw_value")
        .count()
    )
    statuses = ("null", "blank", "malformed", "ok")
    # One placeholder row per field keeps all five in the profile even if the feed is empty.
    placeholders = feed.sparkSession.range(1).select(
        F.explode(F.lit(HIRES.columns)).alias("field")
    )
    return (
        union_all(value_counts.withColumn("state", _value_status()), placeholders)
        .groupBy("field")
        .agg(
            *(
                F.expr(f"sum(IF(state = '{status}', count, 0)) AS {status}_count")
                for status in statuses
            ),
            F.expr("count(raw_value) AS distinct_count"),
            F.expr("max(length(raw_value)) AS max_length"),
        )
    )


def approx_frequent_bad_values(feed: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return values that make up roughly ``min_share`` or more of a field's malformed records.

    A frequent-items sketch per field avoids a shuffle by value. Its count error is less
    than 0.03% of the field's malformed records.
    """
    malformed = _unpivot_fields(feed).filter(_value_status() == "malformed").distinct()
    top_k = int(1 / min_share) + 1
    frequent_items = malformed.groupBy("field").agg(
        F.expr("count(*) AS bad_records"),
        F.expr(f"approx_top_k(raw_value, {top_k}, {max(10_000, top_k)}) AS frequent"),
    )
    return (
        frequent_items.selectExpr(
            "field", "bad_records", "inline(frequent) AS (raw_value, approx_count)"
        )
        .filter(F.col("approx_count") >= F.col("bad_records") * min_share)
        .drop("bad_records")
    )


def approx_arrival_lag(feed: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return monthly hire-to-arrival lag quantiles in seconds, with rank error ``1 / accuracy``."""
    lag = F.unix_seconds("received_at") - F.unix_seconds(hire_time("datetime"))
    lags = with_pushdown_barrier(feed, lag=lag).filter("lag IS NOT NULL")
    quantiles = f"percentile_approx(lag, array(0.5, 0.9, 0.99), {accuracy:d}) AS lags"
    return (
        lags.select("seq", "received_at", "lag")
        .distinct()
        .groupBy(utc_month("received_at").alias("received_month"))
        .agg(F.expr("count(*) AS record_count"), F.expr(quantiles))
        .selectExpr(
            "* EXCEPT (lags)", "lags[0] AS p50", "lags[1] AS p90", "lags[2] AS p99"
        )
    )


def extract_feed_ids(feed: DataFrame) -> DataFrame:
    """Return the integer ``id`` of every feed row whose id can be parsed."""
    parsed = with_pushdown_barrier(feed, id_value=integer_value("id"))
    return parsed.filter("id_value IS NOT NULL").selectExpr("id_value AS id")
