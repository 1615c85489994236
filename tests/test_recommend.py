"""Recommendation scores and batched requests on a worked example."""

import datetime as dt
import random

from voltlake.plans import recommend, reports


def test_snapshot_scores_and_requests(spark):
    stations = spark.createDataFrame(
        [("A", "1", "Alpha", "n", "c", "CA", "J1772", 2, "low"), ("B", "2", "Beta", "n", "c", "ca", "J1772", 2, "low"), ("C", "3", "Gamma", "n", "c", "CA", "J1772", 2, "low")],
        "station_id string, source_station_id string, station_name string, network string, city string, state string, connector_types string, port_count long, traffic_segment string",
    )
    health = spark.createDataFrame([("A", "CA", 0.0), ("B", "ca", 10.0)], "station_id string, state string, failure_rate_per_100_sessions double")
    day = dt.date(2024, 1, 2)
    daily = spark.createDataFrame([("A", day, 0.0, 4), ("B", day, 10.0, 2), ("A", dt.date(2024, 1, 1), 50.0, 1)], "station_id string, metric_date date, avg_queue_minutes double, session_count long")
    preds = spark.createDataFrame([("A", day, 0.1), ("B", day, 0.35), ("B", dt.date(2024, 1, 1), 0.9)], "station_id string, metric_date date, predicted_failure_probability double")
    snap = recommend.recommendation_snapshot(stations, health, daily, preds)
    scores = {r.station_id: r.recommendation_score for r in snap.collect()}
    assert scores == {"A": 0.96, "B": 0.58, "C": 0.9}
    req = spark.createDataFrame([(1, " ca ", 5, 0.35), (2, "CA", 1, 0.2), (3, "ZZ", 5, 0.35)], "request_id long, state string, top_k long, max_risk double")
    got = sorted((r.request_id, r.rank, r.station_id) for r in recommend.recommend_stations(snap, req).collect())
    assert got == [(1, 1, "A"), (1, 2, "C"), (1, 3, "B"), (2, 1, "A")]
    assert [r.state for r in reports.available_states(stations).collect()] == ["CA", "ca"]


def test_many_requests_read_few_stations(spark):
    rng = random.Random(2)
    rows = [(f"s{k:04}", f"Name {k}", "c", rng.choice(["CA", " ca", "TX"]), rng.choice([0.1, 0.2, 0.5, round(rng.random(), 3)]), round(rng.random(), 2)) for k in range(3000)]
    columns = "station_id string, station_name string, city string, state string, predicted_failure_probability double, recommendation_score double"
    snapshot = spark.createDataFrame(rows + [("s", "No state", "c", None, 0.0, 1.0)], columns).repartition(4)
    few = recommend.contenders(snapshot).cache()
    assert few.count() < 500
    requests = [(k, rng.choice(["ca", "TX ", "ZZ"]), rng.randint(1, 20), cap) for k, cap in enumerate([0.0, 1.0, 0.1, 0.5, 0.35] + [round(rng.random(), 3) for _ in range(300)])]
    table = spark.createDataFrame(requests, "request_id long, state string, top_k long, max_risk double")
    got = sorted((r.request_id, r.rank, r.station_id) for r in recommend.recommend_stations(few, table).collect())
    want = []
    for k, state, top, cap in requests:
        able = sorted((-r[5], r[0]) for r in rows if r[3].strip().upper() == state.strip().upper() and r[4] <= cap)
        want += [(k, n + 1, station) for n, (_, station) in enumerate(able[:top])]
    assert got == sorted(want)
