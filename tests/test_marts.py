"""Marts and warehouse rules on small hand-made tables with worked answers."""

from pyspark.sql import functions as F

from voltlake.operators.dedupe import split_consistent
from voltlake.operators.keys import with_dense_key, with_ordinal
from voltlake.plans import marts, quality, warehouse
from voltlake.sources.schemas import CHARGE_SESSIONS, FAILURE_EVENTS, QUEUE_EVENTS


def _session(sid, station, start, energy, queue=0, duration=30, price=1.0, flag="true"):
    return (sid, station, "1", "u", "v", "J1772", 1, start, start, duration, energy, queue, flag, price, 10, 80, "normal", "commuter")


def _tables(spark, sessions, queue=(), failures=()):
    s = spark.createDataFrame(sessions, CHARGE_SESSIONS)
    q = spark.createDataFrame(list(queue), QUEUE_EVENTS)
    f = spark.createDataFrame(list(failures), FAILURE_EVENTS)
    reg = spark.createDataFrame([("A", "CA"), ("B", "TX")], "station_id string, state string")
    return warehouse.fact_charging_sessions(warehouse.clean_sessions(s)), reg, warehouse.fact_queue_events(q), warehouse.fact_failure_events(f)


def _failure(fid, station, opened):
    return (fid, station, "1", "", 1, opened, None, 30, "low", "x", "y")


def test_station_day_counts_each_session_once(spark):
    t = "2024-01-01T10:00:00+00:00"
    sess, reg, q, f = _tables(
        spark,
        [_session("s1", "A", t, 10.0), _session("s2", "A", t, 20.0)],
        queue=[("q1", "A", "s1", t, 1, 5, "r"), ("q2", "A", "s1", t, 1, 5, "r")],
        failures=[_failure("f1", "A", t), _failure("f2", "A", t)],
    )
    row = marts.station_daily_metrics(sess, reg, q, f).collect()[0]
    assert (row.session_count, row.total_energy_kwh, row.queue_event_count, row.failure_event_count) == (2, 30.0, 2, 2)
    fan = marts.station_daily_metrics(sess, reg, q, f, fanout=True).collect()[0]
    # s1 (10 kWh) repeats per queue event and per failure: 4 rows; s2 (20 kWh) per failure: 2 rows
    assert (fan.session_count, fan.total_energy_kwh, fan.queue_event_count, fan.failure_event_count) == (6, 80.0, 2, 2)


def test_failure_without_sessions_has_no_station_day(spark):
    sess, reg, q, f = _tables(spark, [_session("s1", "A", "2024-01-01T10:00:00Z", 10.0)], failures=[_failure("f1", "B", "2024-01-01T09:00:00Z")])
    rows = marts.station_daily_metrics(sess, reg, q, f).collect()
    assert [r.station_id for r in rows] == ["A"]
    tele = spark.createDataFrame([], "station_id string, packet_loss_pct double")
    health = {r.station_id: r for r in marts.station_health(reg, sess, f, tele).collect()}
    assert health["B"].total_failures == 1 and health["B"].failure_rate_per_100_sessions == 0.0
    assert health["A"].avg_packet_loss_pct == 0.0


def test_failure_rate_per_100(spark):
    t = "2024-01-01T10:00:00Z"
    sess, reg, q, f = _tables(spark, [_session(f"s{i}", "A", t, 1.0) for i in range(3)], failures=[_failure("f1", "A", t)])
    tele = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("A", None)], "station_id string, packet_loss_pct double")
    h = [r for r in marts.station_health(reg, sess, f, tele).collect() if r.station_id == "A"][0]
    assert h.failure_rate_per_100_sessions == 33.33 and h.avg_packet_loss_pct == 1.5


def test_peak_flag_and_resends(spark):
    t = "2024-01-01T10:00:00Z"
    rows = [
        _session("s1", "A", t, 1.0, flag="true"), _session("s1", "A", t, 1.0, flag="true"),
        _session("s2", "A", t, 1.0, flag="True"), _session("s3", "A", t, 1.0, flag=None),
        _session("s4", "A", t, 1.0), _session("s4", "A", t, 2.0),
        _session(None, "A", t, 1.0), _session(None, "A", t, 1.0),
    ]
    df = spark.createDataFrame(rows, CHARGE_SESSIONS)
    clean, conflicts = split_consistent(df, "session_id")
    fact = {r.session_id: r.peak_period_flag for r in warehouse.fact_charging_sessions(clean).collect()}
    assert fact == {"s1": 1, "s2": 0, "s3": 0, None: 1}
    assert [r[0] for r in conflicts.collect()] == ["s4"]
    assert warehouse.session_quarantine(df).count() == 2


def test_measures_and_checks_agree_with_whole_sessions(spark):
    t = "2024-01-01T10:00:00Z"
    rows = [
        _session("s1", "A", t, 1.0), _session("s1", "A", t, 1.0), _session("s2", None, t, None), _session("s3", "B", "bad", -1.0),
        _session("s4", "A", t, 1.0, flag="true"), _session("s4", "A", t, 1.0, flag="false"), _session(None, "A", t, 1.0),
    ]
    df = spark.createDataFrame(rows, CHARGE_SESSIONS)
    clean = warehouse.clean_sessions(df)
    fact = warehouse.fact_charging_sessions(clean)
    got = warehouse.session_measures(df)
    assert sorted(got.collect(), key=str) == sorted(fact.select(got.columns).collect(), key=str) and got.count() == 4
    failed = [[c.first().failed_rows for c in quality.session_value_checks(s)] for s in (clean, fact)]
    assert failed[0] == failed[1] and failed[0][0] > 0 and failed[0][1] == 1


def test_dense_keys_ignore_partitioning(spark):
    ids = [f"K{i:04d}" for i in range(500)] + ["a", "Z", "é"]
    df = spark.createDataFrame([(i,) for i in ids], "k string")
    expected = {k: n + 1 for n, k in enumerate(sorted(ids, key=lambda s: s.encode()))}
    for parts in (1, 7):
        got = {r.k: r.key for r in with_dense_key(df.repartition(parts), "k", "key").collect()}
        assert got == expected
    ordinals = sorted(r.o for r in with_ordinal(df.repartition(5), [F.col("k").desc()], "o").collect())
    assert ordinals == list(range(1, len(ids) + 1))
