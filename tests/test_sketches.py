"""Tests that approximate results stay within their error bounds."""

from collections import Counter, defaultdict

from hireledger import HIRES
from hireledger.operators.id_filter import ID_FILTER, build_id_filter, probe_id_filter
from hireledger.plans import feed_quality, people
from hireledger.queries import audits, feed
from tests import plain
from tests.helpers import local_path, rows


def test_distinct_name_estimates_are_within_five_percent(spark, data_dir):
    names = defaultdict(list)
    for _, name, hired_at, department_id, _ in plain.read_hires_with_timestamps(
        data_dir
    ):
        if not plain.is_blank(name):
            for period in (f"{hired_at.year:04}", "all"):
                names[department_id, period].append(plain.folded(name))
    actual = rows(audits.approx_distinct_names(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(names)
    for department_id, period, hire_count, estimate in actual:
        exact = names[department_id, period]
        assert hire_count == len(exact)
        assert estimate >= 1 and abs(estimate - len(set(exact))) <= max(
            2, 0.05 * len(set(exact))
        )


def test_distinct_name_estimates_stay_accurate_beyond_sketch_exact_range(spark):
    hires_df = spark.range(600_000).selectExpr(
        "'Hire ' || (id % 200000) AS name",
        "(2019 + id % 3) || '-05-05' AS datetime",
        "1L AS department_id",
    )
    estimates = [
        estimate for *_, estimate in rows(people.approx_distinct_names(hires_df))
    ]
    assert len(estimates) == 4 and all(
        190_000 <= estimate <= 210_000 for estimate in estimates
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags = defaultdict(list)
    for _, _, received_at, _, _, text, *_ in plain.read_feed_records(data_dir):
        if hired_at := plain.hire_time(text):
            lag = received_at.replace(microsecond=0) - hired_at
            lags[f"{received_at:%Y-%m}"].append(int(lag.total_seconds()))
    actual = rows(feed.approx_arrival_lag(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (key, len(lags[key])) for key in lags
    )
    for month, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lags[month]
            assert (
                sum(lag < estimate for lag in lags[month])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(lag <= estimate for lag in lags[month])
                >= (quantile - 0.005) * count - 1
            )


def test_reports_frequent_bad_values_and_omits_rare_ones(spark, data_dir):
    bad_counts = defaultdict(Counter)
    for record in plain.read_feed_records(data_dir):
        for field, text in zip(HIRES.columns, record[3:]):
            is_valid = (
                plain.is_iso(text)
                if field == "datetime"
                else plain.integer(text) is not None
            )
            if field != "name" and not plain.is_blank(text) and not is_valid:
                bad_counts[field][text] += 1
    estimates = {
        row[:2]: row[2]
        for row in rows(feed.approx_frequent_bad_values(spark, data_dir))
    }
    for field, counts in bad_counts.items():
        frequent = (
            text for text, count in counts.items() if count >= 0.02 * counts.total()
        )
        assert all((field, text) in estimates for text in frequent)
    for (field, text), estimate in estimates.items():
        one_percent = 0.01 * bad_counts[field].total()
        assert (
            bad_counts[field][text] >= one_percent
            and abs(estimate - bad_counts[field][text]) <= one_percent
        )


def test_detects_frequent_bad_value_when_cardinality_exceeds_sketch_capacity(spark):
    valid_columns = (f"'20210101' AS {name}" for name in HIRES.columns[1:])
    records_df = spark.range(200_000).selectExpr(
        "id AS seq", "IF(id % 50 = 0, 'N/A', 'x' || id) AS id", *valid_columns
    )
    [(field, text, estimate)] = rows(
        feed_quality.approx_frequent_bad_values(records_df)
    )
    assert (field, text) == ("id", "N/A") and abs(estimate - 4_000) <= 2_000


def test_prefilter_has_no_false_negatives(spark, data_dir):
    stored_ids = plain.read_ids(data_dir, HIRES.name)
    incoming_ids = {
        plain.integer(record[3]) for record in plain.read_feed_records(data_dir)
    } - {None}
    actual = rows(feed.known_id_prefilter(spark, data_dir))
    assert sorted(id_ for id_, _ in actual) == sorted(incoming_ids)
    flagged_ids = {id_ for id_, maybe_stored in actual if maybe_stored}
    assert flagged_ids >= incoming_ids & stored_ids
    assert len(flagged_ids - stored_ids) <= 0.01 * len(incoming_ids - stored_ids) + 5


def test_saved_filter_is_compact_with_low_false_positive_rate(spark, store):
    id_count = 1_000_000
    with store.load() as load:
        load.replace(ID_FILTER, build_id_filter(spark.range(id_count)))
    [folder] = store.folders(ID_FILTER)
    size_bytes = sum(file.stat().st_size for file in local_path(folder).iterdir())
    probed_df = probe_id_filter(spark.range(-100_000, 100_000), store.read(ID_FILTER))
    assert size_bytes <= 4 * id_count
    assert probed_df.filter("id >= 0 AND maybe_stored").count() == 100_000
    assert probed_df.filter("id < 0 AND maybe_stored").count() < 100
