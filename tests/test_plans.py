"""Physical plans: JVM-only expressions, pushed filters, pruned columns, partial top-k."""

import re

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from voltlake.operators import dedupe
from voltlake.plans import jobs, reports
from voltlake.plans.layers import Layers
from voltlake.streaming.jobs import readings_once


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "station_daily_metrics", "station_daily_metrics_fanout", "state_daily_demand", "station_health",
    "station_day_features", "quality_report", "failure_features", "build_maintenance_index",
    "key_uniqueness_report", "merge_weather_history", "approx_daily_active_drivers", "generate_sessions",
])
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in text, node


def test_session_dedupe_exchanges_each_row_once(spark):
    text = plan_text(jobs.dedupe_session_stage(spark, data_dir("sf0.001")))
    assert text.count("Exchange ") == 1
    assert text.count("partial_first(struct(session_id") == 1 and "partial_min(struct(session_id" not in text


@pytest.mark.parametrize("name", ["station_health", "station_day_features", "state_daily_demand"])
def test_marts_exchange_only_what_they_sum_up(spark, name):
    carried = re.findall(r"partial_first\(struct\((.*?)\)", plan_text(getattr(jobs, name)(spark, data_dir("sf0.001"))))
    assert carried and not any(c in text for text in carried for c in ("vehicle_id", "session_end_utc", "driver_segment"))


def test_large_tables_in_small_files_are_not_broadcast(spark, scratch):
    spark.range(300_000).select(F.xxhash64("id").alias("k")).write.parquet(f"{scratch}/keys")
    Layers(spark, scratch)
    keys = spark.read.parquet(f"{scratch}/keys")
    assert "BroadcastHashJoin" not in plan_text(keys.join(spark.read.parquet(f"{scratch}/keys"), "k"))


def test_newest_snapshot_filter_reaches_scan(spark):
    df = jobs.ingest_grid_feed(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in text


def test_narrow_projection_prunes_scan(spark):
    df = jobs.fact_queue_events(spark, data_dir("sf0.001")).select("queue_event_id", "queue_date")
    text = plan_text(df)
    assert "ReadSchema: struct<queue_event_id:string,event_ts_utc:string>" in text


def test_top_k_limits_before_shuffle(spark):
    text = plan_text(jobs.fragile_stations(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_results_ignore_shuffle_partitions(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in jobs.station_daily_metrics(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(tuple(r) for r in jobs.station_daily_metrics(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_names_of_a_few_station_days_do_not_broadcast_all_stations(spark):
    stations = spark.createDataFrame([("A", "a", "x", "CA"), ("B", "b", "y", "CA")], "station_id string, station_name string, city string, state string")
    days = spark.createDataFrame([("A", "2024-01-01", 0.5, 1), ("C", "2024-01-02", 0.1, 0)], "station_id string, metric_date string, predicted_failure_probability double, predicted_failure_flag int")
    found = reports.high_risk_station_days(days, stations)
    assert not re.search("BroadcastHashJoin.*LeftOuter", plan_text(found))
    assert [tuple(r)[:4] for r in found.orderBy("rank").collect()] == [(1, "C", "2024-01-02", None), (2, "A", "2024-01-01", "a")]


def meets_before_comparing(df) -> bool:
    """Whether no table's rows are grouped before they are sent to the tasks of their keys."""
    return all(above.rfind("Aggregate(") < above.rfind("Exchange ") for above in plan_text(df).split("FileScan")[:-1])


def test_readings_are_not_held_by_the_tasks_that_read_files(spark):
    assert meets_before_comparing(jobs.fact_telemetry_events(spark, data_dir("sf0.001")))


def test_keys_are_not_held_by_the_tasks_that_read_files(spark):
    assert meets_before_comparing(jobs.key_uniqueness_report(spark, data_dir("sf0.001")))


def test_streamed_readings_are_not_held_by_the_tasks_that_read_files(spark):
    assert meets_before_comparing(readings_once(Layers(spark, data_dir("sf0.001")).raw.telemetry_events))


def test_more_readings_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 10)
    root = data_dir("sf0.001")
    tasks = str(Layers(spark, root).raw.telemetry_events.count() // 10)
    assert tasks in re.findall(r"hashpartitioning\(session_id#\d+, (\d+)\)", plan_text(jobs.session_energy_audit(spark, root)))
