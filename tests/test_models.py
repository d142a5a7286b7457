"""Tests that evaluate the models on held-out data."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hireledger import DEPARTMENTS, HIRES, JOBS
from hireledger.plans.models import forecast_department_hires, suggest_departments
from hireledger.plans.reports import year_over_year_hires
from hireledger.queries import models
from hireledger.sources.dataset import FEED, Dataset
from tests import plain
from tests.helpers import make_df, rows, read_stored_rows
from tests.hostile import START

SAMPLES = ["sf0.001", "sf0.01", "sf0.1"]


def _count_hires_per_quarter(data_dir: str) -> Counter:
    hires = plain.read_hires_with_timestamps(data_dir)
    return Counter((dept, ts.year, (ts.month + 2) // 3) for _, _, ts, dept, _ in hires)


def test_forecast_covers_every_department_and_quarter(spark, data_dir):
    counts = _count_hires_per_quarter(data_dir)
    training_departments = {
        department for department, year, _ in counts if 2018 <= year <= 2021
    }
    forecasts = rows(models.forecast_department_hires(spark, data_dir))
    departments = sorted(plain.read_ids(data_dir, DEPARTMENTS.name))
    assert sorted(row[:2] for row in forecasts) == [
        (d, q) for d in departments for q in (1, 2, 3, 4)
    ]
    for department, quarter, forecast, actual in forecasts:
        assert actual == counts[department, 2022, quarter]
        assert 0 <= forecast < math.inf and (
            department in training_departments or forecast == 0
        )


@pytest.mark.parametrize("sample", SAMPLES)
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, sample):
    counts = _count_hires_per_quarter(str(data_root / sample))
    forecasts = rows(models.forecast_department_hires(spark, str(data_root / sample)))
    error = sum(abs(forecast - actual) for *_, forecast, actual in forecasts)
    baseline_error = sum(
        abs(counts[dept, 2021, quarter] - actual)
        for dept, quarter, _, actual in forecasts
    )
    assert error < baseline_error


def test_forecast_uses_exactly_the_four_training_years(spark):
    def run_forecast(*extra_years: int) -> list[tuple]:
        years = [*range(2018, 2022)] * 5 + list(extra_years) * 3
        hires_df = make_df(
            spark, HIRES, [(i, "x", f"{y}-02-01", 1, 1) for i, y in enumerate(years)]
        )
        forecast_df = forecast_department_hires(
            hires_df, make_df(spark, DEPARTMENTS, [(1, "x")])
        )
        return sorted(rows(forecast_df.drop("actual")))

    baseline = run_forecast()
    assert run_forecast(2017, 2022, 2023) == baseline
    assert all(run_forecast(year) != baseline for year in range(2018, 2022))


def test_forecast_counts_every_hire_in_high_volume_quarter(spark):
    def run_forecast(peak_hires: int) -> list[tuple]:
        years = [2018] * peak_hires + [2019, 2020, 2021] * 5
        hires_df = make_df(
            spark, HIRES, [(i, "x", f"{y}-02-01", 1, 1) for i, y in enumerate(years)]
        )
        return sorted(
            rows(
                forecast_department_hires(
                    hires_df, make_df(spark, DEPARTMENTS, [(1, "x")])
                )
            )
        )

    assert run_forecast(20) != run_forecast(21)


def test_confidence_increases_with_seasonal_strength(spark):
    records = (
        [("2021-07-01", 1)] * 6 + [("2021-08-01", 1)] * 4 + [("2021-01-01", 2)] * 5
    )
    hires_df = make_df(
        spark, HIRES, [(i, "x", *hire, 1) for i, hire in enumerate(records)]
    )
    catalogs = make_df(spark, DEPARTMENTS, [(1, "x"), (2, "y")]), make_df(
        spark, JOBS, [(1, "z")]
    )
    feed_df = make_df(
        spark,
        FEED,
        [(n, 0, START, "", "", f"2022-0{n}-01", "", "1") for n in (7, 8, 9)],
    )
    confidence = dict(
        rows(
            suggest_departments(feed_df, *catalogs, hires_df).select(
                "seq", "confidence"
            )
        )
    )
    assert confidence[7] > confidence[8] > confidence[9] == pytest.approx(2 / 3)


def _with_bulk_import(dataset: Dataset, day: str):
    """Return the stored hires plus about 50% synthetic rows, all for one department and date."""
    department_id = dataset.departments.selectExpr("min(id)").first()[0]
    overrides = {"datetime": F.lit(day), "department_id": F.lit(department_id)}
    return dataset.hires.union(dataset.hires.sample(0.5, seed=1).withColumns(overrides))


@pytest.mark.parametrize("day", ["2018-05-05", "2020-05-05", "2021-05-05"])
def test_forecast_is_robust_to_bulk_import(spark, sample_dir, day):
    dataset = Dataset(spark, sample_dir)
    hires_df = _with_bulk_import(dataset, day)
    forecasts = rows(forecast_department_hires(hires_df, dataset.departments))
    baseline = rows(year_over_year_hires(hires_df, dataset.departments, 2022))
    error = sum(abs(forecast - actual) for *_, forecast, actual in forecasts)
    assert error <= 1.05 * sum(
        abs(previous - actual) for *_, actual, previous, _ in baseline
    )


def test_seasonal_suggestions_are_robust_to_bulk_import(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    hires_df = _with_bulk_import(dataset, "2021-05-05")

    def count_correct(feed_df) -> int:
        suggestions_df = suggest_departments(
            feed_df, dataset.departments, dataset.jobs, hires_df
        )
        return suggestions_df.filter("suggested_id = given_id").count()

    assert count_correct(dataset.feed) >= 0.98 * count_correct(
        dataset.feed.withColumn("datetime", F.lit(""))
    )


def _read_training_pairs(data_dir: str) -> list[tuple]:
    departments, jobs = (
        plain.read_ids(data_dir, table.name) for table in (DEPARTMENTS, JOBS)
    )
    pairs = (row[3:] for row in read_stored_rows(data_dir, HIRES.name))
    return [(dept, job) for dept, job in pairs if dept in departments and job in jobs]


def test_suggests_department_for_every_record_with_known_job(spark, data_dir):
    departments, jobs = (
        plain.read_ids(data_dir, table.name) for table in (DEPARTMENTS, JOBS)
    )
    expected = Counter(
        (
            seq,
            (
                plain.integer(department)
                if plain.integer(department) in departments
                else None
            ),
        )
        for seq, *_, department, job in plain.read_feed_records(data_dir)
        if plain.integer(job) in jobs
    )
    suggestions = rows(models.suggest_departments(spark, data_dir))
    actual = Counter((seq, label) for seq, _, _, label in suggestions)
    assert actual == (expected if _read_training_pairs(data_dir) else Counter())
    assert all(
        id_ in departments and 0 < confidence <= 1
        for _, id_, confidence, _ in suggestions
    )


@pytest.mark.parametrize("sample", SAMPLES)
def test_suggestion_accuracy_is_comparable_to_most_frequent_baseline(
    spark, data_root, sample
):
    data_dir = str(data_root / sample)
    top_dept_by_job = {}
    for (dept, job), _ in sorted(
        Counter(_read_training_pairs(data_dir)).items(), key=lambda x: (-x[1], x[0])
    ):
        top_dept_by_job.setdefault(job, dept)
    job_by_seq = {
        record[0]: plain.integer(record[-1])
        for record in plain.read_feed_records(data_dir)
    }
    labelled = rows(
        models.suggest_departments(spark, data_dir).filter("given_id IS NOT NULL")
    )
    num_correct = sum(suggested == label for _, suggested, _, label in labelled)
    assert num_correct >= 0.95 * sum(
        top_dept_by_job.get(job_by_seq[seq]) == label for seq, _, _, label in labelled
    )


def test_hire_month_disambiguates_departments_with_same_job(spark):
    departments_df = make_df(spark, DEPARTMENTS, [(1, "Winter"), (2, "Summer")])
    jobs_df = make_df(spark, JOBS, [(1, "Guide"), (2, "Never filled")])
    seasonal_hires = [(i, "x", "2021-01-10", 1, 1) for i in range(30)]
    seasonal_hires += [(i, "x", "2021-07-10", 2, 1) for i in range(30, 50)]
    inputs = [
        ("2022-07-01", "1"),
        ("2022-01-01", "1"),
        ("unreadable", "1"),
        ("2022-07-01", "2"),
    ]
    records = [
        (seq, 0, START, "", "", text, "", job) for seq, (text, job) in enumerate(inputs)
    ]
    feed_df = make_df(spark, FEED, records)

    suggestions_df = suggest_departments(
        feed_df, departments_df, jobs_df, make_df(spark, HIRES, seasonal_hires)
    )
    assert dict(rows(suggestions_df.select("seq", "suggested_id"))) == {
        0: 2,
        1: 1,
        2: 1,
        3: 1,
    }
    assert suggest_departments(
        feed_df, departments_df, jobs_df, make_df(spark, HIRES, [])
    ).isEmpty()


def test_seasonal_clustering_converges(spark, data_dir):
    departments = plain.read_ids(data_dir, DEPARTMENTS.name)
    monthly_counts = defaultdict(Counter)
    for _, _, ts, department, _ in plain.read_hires_with_timestamps(data_dir):
        if department in departments:
            monthly_counts[department][ts.month] += 1
    profiles = {
        id_: tuple(n[m] / n.total() for m in range(1, 13))
        for id_, n in monthly_counts.items()
    }

    assignments = rows(models.cluster_departments_by_season(spark, data_dir))
    members = defaultdict(list)
    for department, _, cluster, _ in assignments:
        members[cluster].append(department)
    centroids = {
        cluster: [
            sum(shares) / len(ids) for shares in zip(*(profiles[id_] for id_ in ids))
        ]
        for cluster, ids in members.items()
    }
    assert sorted(row[0] for row in assignments) == sorted(profiles)
    assert len(members) == min(4, len(set(profiles.values())))
    for department, hires, cluster, distance in assignments:
        distances = {
            label: math.dist(profiles[department], centroid)
            for label, centroid in centroids.items()
        }
        assert (hires, cluster) == (
            monthly_counts[department].total(),
            min(members[cluster]),
        )
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance <= min(distances.values()) + 1e-6
