"""Batch upserts, streaming with restarts, landing round trips and approximate aggregates."""

import os

import pytest
from pyspark.sql import functions as F

from frames import data_dir, normalised
from voltlake.plans import jobs
from voltlake.plans.layers import Layers
from voltlake.plans.incremental import StationDailyStore
from voltlake.sources import landing
from voltlake.sources.schemas import TABLES
from voltlake.streaming.jobs import KeyedTable, TelemetryHealth, queue_pressure_stream, station_daily_stream, telemetry_health_stream


def _same(a, b):
    assert normalised([tuple(r) for r in a.collect()]) == normalised([tuple(r) for r in b.select(*a.columns).collect()])


def test_batches_equal_full_rebuild(spark, scratch):
    root = data_dir("sf0.001")
    L = Layers(spark, root)
    s = L.raw.charge_sessions
    h = F.pmod(F.xxhash64(*[F.col(c) for c in s.columns]), F.lit(3))
    store = StationDailyStore(spark, os.path.join(scratch, "store"), L.registry, L.queue, L.failures)
    for i in range(3):
        store.apply(s.filter(h == i), f"b{i}")
    store.apply(s.filter(h == 1), "b1")
    _same(store.current(), L.station_daily())
    # a conflicting re-send removes the session from its station-day
    one = L.clean_sessions.filter(F.col("station_id").isNotNull()).orderBy("session_id").limit(1)
    changed = one.withColumn("energy_kwh", F.coalesce(F.col("energy_kwh"), F.lit(0.0)) + 1)
    store.apply(changed, "resend")
    full = s.unionByName(changed)
    from voltlake.plans import marts, warehouse
    expected = marts.station_daily_metrics(
        warehouse.fact_charging_sessions(warehouse.clean_sessions(full)), L.registry, L.queue, L.failures)
    _same(store.current(), expected)


def test_stream_survives_restart(spark, scratch):
    root = data_dir("sf0.001")
    L = Layers(spark, root)
    src = os.path.join(scratch, "incoming")
    s = L.raw.charge_sessions
    h = F.pmod(F.xxhash64(*[F.col(c) for c in s.columns]), F.lit(4))
    for i in range(2):
        s.filter(h == i).write.parquet(os.path.join(src, f"part{i}"))
    store = StationDailyStore(spark, os.path.join(scratch, "store"), L.registry, L.queue, L.failures)
    ckpt = os.path.join(scratch, "ckpt")
    station_daily_stream(spark, src + "/*", store, ckpt, max_files=1)
    for i in range(2, 4):
        s.filter(h == i).write.parquet(os.path.join(src, f"part{i}"))
    station_daily_stream(spark, src + "/*", store, ckpt, max_files=1)
    _same(store.current(), L.station_daily())


def test_queue_pressure_stream(spark, scratch):
    root = data_dir("sf0.001")
    src = os.path.join(scratch, "incoming")
    q_raw = Layers(spark, root).raw.queue_events
    h = F.pmod(F.xxhash64("queue_event_id"), F.lit(3))
    for i in range(3):
        q_raw.filter(h == i).write.parquet(os.path.join(src, f"part{i}"))
    table = KeyedTable(spark, os.path.join(scratch, "t"), ["station_id", "window_start"], partition_by="window_date")
    ckpt = os.path.join(scratch, "c")
    queue_pressure_stream(spark, src + "/*", table, ckpt, max_files=1)
    # a restart with nothing new changes nothing
    queue_pressure_stream(spark, src + "/*", table, ckpt, max_files=1)
    out = table.latest()
    q = Layers(spark, root).queue
    expected = q.filter(F.col("event_ts_utc").isNotNull()).groupBy("station_id", F.date_trunc("hour", "event_ts_utc").alias("window_start")).agg(
        F.count(F.lit(1)).alias("queue_events"), F.max("queue_depth").alias("max_queue_depth"))
    got = out.select("station_id", "window_start", "queue_events", "max_queue_depth")
    _same(got, expected)


def test_telemetry_repeats_count_once_across_batches_and_restarts(spark, scratch):
    root, src = data_dir("sf0.001"), os.path.join(scratch, "incoming")
    readings = Layers(spark, root).raw.telemetry_events
    part = F.pmod(F.xxhash64("telemetry_id"), F.lit(3))
    health, progress = TelemetryHealth(spark, os.path.join(scratch, "health")), os.path.join(scratch, "progress")
    readings.where(part < 2).write.parquet(os.path.join(src, "part0"))
    telemetry_health_stream(spark, src + "/*", health, progress, max_files=1)
    readings.where(part > 0).write.parquet(os.path.join(src, "part1"))  # a third of all readings comes again
    telemetry_health_stream(spark, src + "/*", health, progress, max_files=1)
    whole = TelemetryHealth(spark, os.path.join(scratch, "whole"))
    whole.update(readings, 0)
    _same(health.current(), whole.current())
    # an epoch that was cut off after storing its ids counts in full when it is replayed
    cut = TelemetryHealth(spark, os.path.join(scratch, "cut"))
    cut.update(readings, 0)
    cut.totals = os.path.join(scratch, "cut-again")
    cut.update(readings, 0)
    cut.update(readings, 0)
    cut.update(readings, 1)
    _same(cut.current(), whole.current())


def test_landing_round_trip(spark, scratch):
    root = data_dir("sf0.001")
    feed = spark.read.schema(TABLES["grid_feed"]).parquet(f"{root}/grid_feed.parquet")
    landing.land_snapshots(feed, scratch, "grid")
    newest = feed.agg(F.max("snapshot_id")).first()[0]
    landing.land_snapshots(feed.filter(F.col("snapshot_id") == newest), scratch, "grid")
    back = landing.read_landed(spark, scratch, "grid").drop("landed_source")
    _same(back.select(*feed.columns), feed)


def test_approximate_aggregates_are_close(spark):
    root = data_dir("sf0.01")
    L = Layers(spark, root)
    approx = {(r.state, r.metric_date): r.active_drivers for r in jobs.approx_daily_active_drivers(spark, root).collect()}
    exact = L.sessions.join(L.registry.select("station_id", "state"), "station_id").groupBy("state", F.col("session_date").alias("d")).agg(F.count_distinct("user_id").alias("n"))
    for r in exact.collect():
        a = approx[(r.state, r.d)]
        assert (a == r.n) if r.n <= 100 else abs(a - r.n) <= 0.05 * r.n
    q = jobs.approx_session_duration_quantiles(spark, root)
    assert q.count() == L.sessions.filter(F.col("station_id").isNotNull()).select("station_id").distinct().count()


def test_store_quarantines_conflicting_resends(spark, scratch):
    L = Layers(spark, data_dir("sf0.001"))
    store = StationDailyStore(spark, os.path.join(scratch, "store"), L.registry, L.queue, L.failures)
    one = L.clean_sessions.orderBy("session_id").limit(1).cache()
    store.apply(one, "a")
    store.apply(one.withColumn("price_usd", F.coalesce(F.col("price_usd"), F.lit(0.0)) + 1), "b")
    q = store.quarantine().collect()
    assert len(q) == 2 and len({r.session_id for r in q}) == 1


def test_a_batch_writes_only_the_dates_it_touches(spark, scratch):
    L = Layers(spark, data_dir("sf0.001"))
    store = StationDailyStore(spark, os.path.join(scratch, "store"), L.registry, L.queue, L.failures)
    day = F.substring("session_start_utc", 1, 10)
    sessions = L.clean_sessions.join(L.registry.select("station_id"), "station_id", "left_semi").select(L.clean_sessions.columns).cache()
    first, second = [r[0] for r in sessions.groupBy(day.alias("day")).count().orderBy(F.desc("count"), "day").limit(2).collect()]
    folders = lambda v: {f for f in os.listdir(os.path.join(scratch, "store", "mart", f"v={v}")) if f.startswith("metric_date=")}
    store.apply(sessions.where(day != second), "all but one day")
    before = {tuple(r) for r in store.current().collect()}
    store.apply(sessions.where(day == second), "one day")
    assert folders(2) == {f"metric_date={second}"} and len(folders(1)) > 1
    after = {tuple(r) for r in store.current().collect()}
    assert before < after and {str(r[1]) for r in after - before} == {second}
    # made up for the test: a session comes again with a start on another day, so it counts on neither
    one = sessions.where(day == first).orderBy("session_id").limit(1)
    store.apply(one.withColumn("session_start_utc", F.concat(F.lit(second), F.substring("session_start_utc", 11, 99))), "moved")
    assert folders(3) <= {f"metric_date={first}", f"metric_date={second}"}
    rest = sessions.join(one.select("session_id"), "session_id", "left_anti").select(sessions.columns)
    whole = StationDailyStore(spark, os.path.join(scratch, "whole"), L.registry, L.queue, L.failures)
    whole.apply(rest, "rest")
    _same(store.current(), whole.current())


def test_history_merge_is_idempotent_and_order_free(spark):
    from voltlake.plans import history

    feed = Layers(spark, data_dir("sf0.001")).raw.grid_feed
    snaps = sorted(r[0] for r in feed.select("snapshot_id").distinct().collect())
    forward = None
    for sid in snaps:
        forward = history.merge_grid_history(feed.filter(F.col("snapshot_id") == sid), forward)
    backward = None
    for sid in reversed(snaps):
        backward = history.merge_grid_history(feed.filter(F.col("snapshot_id") == sid), backward)
    twice = history.merge_grid_history(feed.filter(F.col("snapshot_id") == snaps[-1]), forward)
    once = history.merge_grid_history(feed)
    _same(forward, once)
    _same(backward, once)
    _same(twice, once)


@pytest.mark.parametrize("kind", ["grid", "weather"])
def test_stored_history_takes_pulls_in_any_order(spark, scratch, kind):
    from voltlake.plans import history

    feed = getattr(Layers(spark, data_dir("sf0.001")).raw, f"{kind}_feed")
    open_store, merge_all = getattr(history, f"{kind}_history"), getattr(history, f"merge_{kind}_history")
    pulls = sorted(r[0] for r in feed.select("snapshot_id").distinct().collect())
    some, store = [pulls[0], pulls[-1], pulls[len(pulls) // 2]], open_store(spark, scratch)
    store.merge(feed.where(F.col("snapshot_id") == some[1]))
    store.merge(feed.where(F.col("snapshot_id").isin(some[0], some[1])))  # an older pull arrives late, a known one again
    found = store.merge(feed.where(F.col("snapshot_id").isin(some)))
    _same(found, merge_all(feed.where(F.col("snapshot_id").isin(some))))
    assert store.merged_pulls() == sorted(some)
    # a known pull isn't read again, whatever it holds now
    _same(store.merge(feed.where(F.col("snapshot_id").isin(some)).limit(3)), found)


def test_quantiles_within_one_percent_of_exact_ranks(spark):
    root = data_dir("sf0.01")
    L = Layers(spark, root)
    approx = {r.station_id: r for r in jobs.approx_session_duration_quantiles(spark, root).collect()}
    values = {}
    for r in L.sessions.filter(F.col("station_id").isNotNull()).select("station_id", "session_duration_minutes", "queue_minutes").collect():
        d = values.setdefault(r.station_id, ([], []))
        if r.session_duration_minutes is not None:
            d[0].append(r.session_duration_minutes)
        if r.queue_minutes is not None:
            d[1].append(r.queue_minutes)

    def ok(xs, got, q):
        xs = sorted(xs)
        n = len(xs)
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == got]
        return ranks and any(abs(rank - q * n) <= tol + 1 for rank in ranks)

    assert set(approx) == set(values)
    for st, (dur, que) in values.items():
        a = approx[st]
        assert a.sessions == len(dur)
        assert ok(dur, a.duration_p50, 0.5) and ok(dur, a.duration_p90, 0.9), st
        assert ok(que, a.queue_p50, 0.5) and ok(que, a.queue_p90, 0.9), st
