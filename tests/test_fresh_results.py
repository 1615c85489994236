"""Results follow the tables: folders of part files, changed files, exact text in exports."""

import os
import shutil

import pytest
from frames import data_dir

from voltlake.plans import build, jobs, recommend
from voltlake.sources.publish import export_csv, latest_complete_run, read_table


@pytest.fixture()
def tables(scratch):
    """A copy of the small tables that a test may change."""
    root = os.path.join(scratch, "tables")
    shutil.copytree(data_dir("sf0.001"), root)
    os.chmod(root, 0o755)
    return root


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("table,job", [("charge_sessions", jobs.stream_station_daily_metrics), ("telemetry_events", jobs.stream_telemetry_station_health), ("queue_events", jobs.stream_queue_pressure_hourly)])
def test_streams_read_tables_of_part_files(spark, tables, table, job):
    want = rows(job(spark, tables))
    parts = os.path.join(tables, "parts")
    spark.read.parquet(f"{tables}/{table}.parquet").repartition(3).write.parquet(parts)
    os.rename(f"{tables}/{table}.parquet", f"{tables}/single")
    os.rename(parts, f"{tables}/{table}.parquet")
    assert want and rows(job(spark, tables)) == want


def test_index_follows_changed_notes(spark, tables):
    before = jobs.build_maintenance_index(spark, tables).select("document_id").distinct().count()
    notes = spark.read.parquet(f"{tables}/maintenance_notes.parquet")
    notes.limit(notes.count() // 2).write.parquet(f"{tables}/half")
    os.rename(f"{tables}/maintenance_notes.parquet", f"{tables}/all_notes")
    os.rename(f"{tables}/half", f"{tables}/maintenance_notes.parquet")
    assert jobs.build_maintenance_index(spark, tables).select("document_id").distinct().count() < before


def test_csv_keeps_text_exactly(spark, scratch):
    texts = [(1, " edge "), (2, 'a "quoted" word'), (3, "two\nlines"), (4, ""), (5, None), (6, "x,y\\z")]
    frame = spark.createDataFrame(texts, "id int, text string")
    export_csv(frame, os.path.join(scratch, "out"), "table")
    back = read_table(spark, [scratch], "out", "table", "csv", frame.schema)
    assert sorted(map(tuple, back.collect())) == texts
    assert build.export_bi_bundle(spark, {"t": frame}, scratch).first().row_count == len(texts)


def test_top_k_out_of_range_is_an_error(spark):
    snapshot = spark.createDataFrame([("s1", "One", "A", "CA", 0.1, 0.9)], "station_id string, station_name string, city string, state string, predicted_failure_probability double, recommendation_score double")
    request = spark.createDataFrame([(1, "CA", 50, 0.5)], "request_id long, state string, top_k long, max_risk double")
    with pytest.raises(Exception, match="50 is not between 1 and 20"):
        recommend.recommend_stations(snapshot, request).collect()


def test_streams_without_events_give_empty_tables(spark, tables):
    for name, job in (("queue_events", jobs.stream_queue_pressure_hourly), ("telemetry_events", jobs.stream_telemetry_station_health)):
        columns = job(spark, tables).schema
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tables}/none")
        os.rename(f"{tables}/{name}.parquet", f"{tables}/old_{name}")
        os.rename(f"{tables}/none", f"{tables}/{name}.parquet")
        empty = job(spark, tables)
        assert empty.count() == 0 and [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in columns]


def test_requests_read_the_published_snapshot(spark, scratch):
    root, store = data_dir("sf0.001"), os.path.join(scratch, "recommendations")
    request = spark.createDataFrame([(1, "CA", 20, 1.0)], "request_id long, state string, top_k long, max_risk double")
    snapshot = jobs.recommendation_snapshot(spark, root, store)
    exported = read_table(spark, [latest_complete_run(spark, store)], "export", "recommendation_snapshot", "csv", snapshot.schema)
    assert rows(exported) == rows(snapshot)
    answers = rows(jobs.recommend_stations(spark, root, request, store))
    assert answers == rows(recommend.recommend_stations(snapshot, request))
    # answers come from the store, not from the tables
    assert rows(jobs.recommend_stations(spark, os.path.join(scratch, "no tables"), request, store)) == answers


def test_metrics_are_those_saved_with_the_model(spark):
    for job in (jobs.failure_model_metrics, jobs.demand_model_metrics):
        found = job(spark, data_dir("sf0.001"))
        assert found.count() == 1 and found.first().test_rows > 0 and "InMemoryRelation" not in found._jdf.queryExecution().toString()
