"""Landing, newest-snapshot reads, CSV stage loading and publishing round trips."""

import os

from pyspark.sql import functions as F

from frames import data_dir
from voltlake.sources import feeds, landing, publish
from voltlake.sources.schemas import TABLES
from voltlake.sources.tables import load_stage_csv, read_raw


def test_latest_landed_snapshot_only(spark, scratch):
    feed = read_raw(spark, data_dir("sf0.001"), "station_feed")
    landing.land_snapshots(feed, scratch, "stations")
    got = landing.read_latest_landed(spark, scratch, "stations", TABLES["station_feed"])
    want = feeds.latest_snapshot(feed)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert landing.landed_snapshot_ids(spark, scratch, "stations") == sorted(r[0] for r in feed.select("snapshot_id").distinct().collect())


def test_no_snapshot_is_an_error(spark, scratch):
    empty = spark.createDataFrame([], TABLES["grid_feed"])
    try:
        feeds.latest_snapshot(empty)
        raise AssertionError("expected an error")
    except feeds.NoSnapshotError:
        pass


def test_csv_stage_matches_by_name(spark, scratch):
    # made-up queue events for this test; columns deliberately out of order, one bad number
    path = os.path.join(scratch, "queue.csv")
    with open(path, "w") as f:
        f.write('queue_reason,queue_event_id,station_id,session_id,event_ts_utc,queue_depth,estimated_wait_minutes\n')
        f.write('"peak, demand",q1,A,s1,2024-01-01T00:00:00Z,2,5\n')
        f.write('slow,q2,A,s2,2024-01-01T00:00:00Z,x,7\n')
    rows = {r.queue_event_id: r for r in load_stage_csv(spark, path, "queue_events").collect()}
    assert rows["q1"].queue_reason == "peak, demand" and rows["q1"].queue_depth == 2
    assert rows["q2"].queue_depth is None and rows["q2"].estimated_wait_minutes == 7
    empty = os.path.join(scratch, "empty.csv")
    open(empty, "w").write("queue_event_id,station_id\n")
    e = load_stage_csv(spark, empty, "queue_events")
    assert e.count() == 0 and e.schema == TABLES["queue_events"]


def test_publish_and_read_first_root(spark, scratch):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    publish.publish_table(df, os.path.join(scratch, "b"), "gold", "t")
    back = publish.read_table(spark, [os.path.join(scratch, "a"), os.path.join(scratch, "b")], "gold", "t")
    assert sorted(r.x for r in back.collect()) == [0, 2, 4, 6, 8]
    publish.publish_table(df.limit(2), os.path.join(scratch, "b"), "gold", "t")
    assert publish.read_table(spark, [os.path.join(scratch, "b")], "gold", "t").count() == 2
