"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from hireledger import HIRES
from hireledger.jobs.ingest import ingest_feed, ingest_hire_export, ingest_hire_fields
from hireledger.queries import (
    all_queries,
    audits,
    backups,
    exports,
    feed,
    reports,
    requests,
)
from hireledger.sources.dataset import EXPORTS, FEED
from hireledger.sources.exports import read_csv
from tests.helpers import make_df, local_path, settings
from tests.hostile import START

READ_ONLY_QUERIES = """
    above_average_by_year backup_diff catalog_name_collisions catalog_upsert_preview
    department_hire_counts departments_above_average duplicate_hires existing_id_conflicts
    feed_batch_counters forecast_department_hires high_reject_batches hire_field_faults
    hires_by_quarter hiring_totals id_gaps late_hires_by_quarter monthly_hiring_trend orphan_hires
    reconcile_csv_with_store repeated_feed_ids report_coverage restore_impact
    top_jobs_per_department unknown_references unresolved_rejects validate_hires
""".split()


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_forced_broadcast_cartesian_join_or_python_udf(
    spark, sample_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(all_queries()[name](spark, sample_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan and "Python" not in plan


def test_year_filter_is_pushed_down_and_unused_columns_are_pruned(spark, sample_dir):
    plan = get_physical_plan(reports.hires_by_quarter(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(datetime,2020-12-31), LessThan(datetime,2022-01-02)" in plan
    )
    assert (
        "ReadSchema: struct<datetime:string,department_id:bigint,job_id:bigint>" in plan
    )
    assert plan.count("RLIKE") == 1


def test_published_hires_report_prunes_partitions_and_skips_parsing(spark, sample_dir):
    plan = get_physical_plan(reports.hires_by_quarter_published(spark, sample_dir))
    [scan] = (line for line in plan.splitlines() if "hires_by_year" in line)
    assert "= 2021)]" in scan.split("PartitionFilters")[1] and "RLIKE" not in plan


@pytest.mark.parametrize(
    ("query", "shared_column"),
    [
        (reports.departments_above_average, "hired"),
        (reports.above_average_by_year, "count"),
        (reports.top_jobs_per_department, "sum"),
        (feed.high_reject_batches, "broken|count"),
        (feed.validate_hires, "first"),
        (feed.feed_batch_counters, "first"),
        (feed.existing_id_conflicts, "first"),
    ],
)
def test_shared_input_reuses_exchange(spark, sample_dir, query, shared_column):
    result_df = query(spark, sample_dir)
    result_df.collect()
    assert re.search(
        rf"ReusedExchange \[.*\b({shared_column})#", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        requests.batch_gate,
        requests.explode_hire_batches,
        exports.scan_hire_csv,
        audits.zone_shifted_hires,
        backups.backup_int_range_check,
    ],
)
def test_row_level_queries_do_not_shuffle_input_with_many_splits(
    spark, sample_dir, query
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [requests.batch_gate, requests.explode_hire_batches, audits.unresolved_rejects],
)
def test_json_is_parsed_once(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("parseJson") == 1


@pytest.mark.parametrize("source", ["export", "log", "feed"])
def test_small_load_pushes_down_id_range_filters(spark, stocked, monkeypatch, source):
    hires = [(str(id_), "Bo Ek", "2021-01-05", "1", "1") for id_ in (0, 9000, 9001)]
    feed_df = make_df(
        spark, FEED, [(seq, 0, START, *hire) for seq, hire in enumerate(hires)]
    )
    lines_df = make_df(
        spark,
        EXPORTS[HIRES],
        [(n, "a", ",".join(hire)) for n, hire in enumerate(hires)],
    )
    ingest = {
        "export": lambda load: ingest_hire_export(load, lines_df),
        "log": lambda load: ingest_hire_fields(load, feed_df, ["seq"]),
        "feed": lambda load: ingest_feed(load, feed_df),
    }[source]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), stocked.load() as load:
        monkeypatch.setattr(
            load, "apply", lambda table, result_df, *_: get_physical_plan(result_df)
        )
        plan = ingest(load)
    for low, high in [(0, 0), (9000, 9001)]:
        assert f"And(GreaterThanOrEqual(id,{low}),LessThanOrEqual(id,{high}))" in plan
    assert (
        re.findall(r"(\w+Join) .*Left(?:Semi|Anti)", plan) == ["BroadcastHashJoin"] * 2
    )
    if source == "export":
        assert not re.search(r"\bname#", plan[plan.index("Exchange") :])


def test_read_csv_checkpoints_once_and_shuffles_only_multiline_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,"two\nlines"\n2,b\n')
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    plan = get_physical_plan(read_csv(spark, str(tmp_path)))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan
