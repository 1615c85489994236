"""Daily downtime against a brute-force minute count on small made-up failures."""

import datetime as dt

from voltlake.plans import downtime

SCHEMA = "failure_event_id string, station_id string, opened_at_utc timestamp, resolved_at_utc timestamp, downtime_minutes long"


def brute(rows, as_of):
    down = {}
    for fid, st, opened, resolved, mins in rows:
        if st is None or opened is None:
            continue
        end = resolved or (opened + dt.timedelta(minutes=mins) if mins is not None else as_of)
        t = opened
        while t < end:
            down.setdefault((st, t.date()), set()).add(t)
            t += dt.timedelta(minutes=1)
    return {k: len(v) for k, v in down.items()}


def test_daily_minutes_match_brute_force(spark):
    T = dt.datetime
    rows = [
        ("f1", "A", T(2024, 1, 1, 23, 0), T(2024, 1, 2, 1, 0), 120),   # crosses midnight
        ("f2", "A", T(2024, 1, 2, 0, 30), T(2024, 1, 2, 2, 0), 90),    # overlaps f1
        ("f3", "B", T(2024, 1, 3, 10, 0), None, 30),                   # unresolved, downtime known
        ("f4", "B", T(2024, 1, 4, 22, 0), None, None),                 # still open: runs to newest instant
        ("f5", None, T(2024, 1, 1, 0, 0), T(2024, 1, 1, 1, 0), 60),    # no station
        ("f6", "C", T(2024, 1, 5, 0, 0), T(2024, 1, 5, 6, 0), 360),    # unknown station
    ]
    reg = spark.createDataFrame([("A", "CA"), ("B", "TX")], "station_id string, state string")
    got = {(r.station_id, r.metric_date): r for r in downtime.station_downtime_daily(spark.createDataFrame(rows, SCHEMA), reg).collect()}
    as_of = T(2024, 1, 5, 6, 0)
    want = {k: v for k, v in brute(rows, as_of).items() if k[0] in ("A", "B")}
    assert {k: round(v.downtime_minutes) for k, v in got.items()} == want
    assert got[("A", dt.date(2024, 1, 2))].failures_open == 2
    assert got[("A", dt.date(2024, 1, 1))].availability_pct == round(100 * (1 - 60 / 1440), 2)
