"""The test tables' folders, and comparing result tables from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

RAW_TABLES = [
    "station_feed", "weather_feed", "grid_feed", "site_profiles", "drivers", "vehicles", "charge_sessions",
    "telemetry_events", "queue_events", "failure_events", "maintenance_tickets", "maintenance_notes",
]


def data_dir(scale: str) -> str:
    """The folder of the test tables of one size."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "as_tuple"):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalised(rows, columns=None, keep=None):
    idx = [columns.index(c) for c in keep] if keep else None
    out = []
    for r in rows:
        vals = list(r) if idx is None else [r[i] for i in idx]
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_key)


def assert_same(spark_df, sql: str, root: str, drop: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(sql, root)
    keep = [c for c in cols if c not in drop]
    assert [c for c in spark_df.columns if c not in drop] == keep, (spark_df.columns, cols)
    got = normalised([tuple(r) for r in spark_df.select(*keep).collect()])
    exp = normalised(expected, cols, keep)
    assert len(got) == len(exp), (len(got), len(exp))
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, diffs[:5]
