"""Hourly port utilization against a brute-force minute count on small made-up sessions."""

import datetime as dt

from voltlake.plans import utilization

SCHEMA = "station_id string, session_start_utc timestamp, session_end_utc timestamp"


def test_busy_minutes_match_brute_force(spark):
    T = dt.datetime
    rows = [
        ("A", T(2024, 1, 1, 9, 50), T(2024, 1, 1, 11, 10)),   # spans three hours
        ("A", T(2024, 1, 1, 10, 0), T(2024, 1, 1, 10, 30)),   # concurrent on another port
        ("A", T(2024, 1, 1, 23, 30), T(2024, 1, 2, 0, 15)),   # crosses midnight
        ("B", T(2024, 1, 1, 8, 0), T(2024, 1, 1, 8, 0)),      # zero length: occupies nothing
        ("B", None, T(2024, 1, 1, 8, 0)),                      # missing start
        ("C", T(2024, 1, 1, 8, 0), T(2024, 1, 1, 9, 0)),      # unknown station
    ]
    reg = spark.createDataFrame([("A", "CA", 2), ("B", "TX", 4)], "station_id string, state string, port_count long")
    got = {(r.station_id, r.hour_start): r for r in utilization.port_utilization_hourly(spark.createDataFrame(rows, SCHEMA), reg).collect()}
    want = {}
    for st, s, e in rows:
        if st not in ("A", "B") or s is None or e is None or e <= s:
            continue
        t = s
        while t < e:
            h = t.replace(minute=0, second=0, microsecond=0)
            want[(st, h)] = want.get((st, h), 0) + 1
            t += dt.timedelta(minutes=1)
    assert {k: v.busy_port_minutes for k, v in got.items()} == {k: float(v) for k, v in want.items()}
    assert got[("A", T(2024, 1, 1, 10))].sessions_active == 2
    assert got[("A", T(2024, 1, 1, 10))].utilization_pct == round(100 * 90 / 120, 2)
