"""Column helpers on small hand-made rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from voltlake.functions import date_prefix, loose_count, mean_half_up, parse_instant, ratio_half_up, round_half_up
from voltlake.sources.feeds import grid_state, lenient_number


def test_loose_counts(spark):
    cells = [None, "", "[]", '["a","b"]', '"4"', "3.7", '"3.7"', '"x"', "null", "-2.9", '{"a":1}', "junk", "7", "true", "1e30", " 5 "]
    df = spark.createDataFrame([(c,) for c in cells], "x string")
    got = [r[0] for r in df.select(loose_count("x")).collect()]
    assert got == [0, 0, 0, 2, 4, 3, 0, 0, 0, -2, 0, 0, 7, 0, 0, 5]


def test_dates_and_instants(spark):
    rows = [("2026-05-21T20:04:42.418305+00:00",), ("2026-05-21T20:04:42Z",), ("2026",), ("junk",), (None,), ("2026-13-01T00:00:00Z",)]
    df = spark.createDataFrame(rows, "t string").select(date_prefix("t").alias("d"), parse_instant("t").alias("i"))
    got = df.collect()
    assert got[0]["d"] == dt.date(2026, 5, 21)
    assert got[0]["i"] == dt.datetime(2026, 5, 21, 20, 4, 42, 418305)
    assert got[1]["i"] == dt.datetime(2026, 5, 21, 20, 4, 42)
    assert all(r["i"] is None for r in got[2:])
    assert got[2]["d"] is None and got[3]["d"] is None and got[5]["d"] is None


def test_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x").cast("decimal(28,10)"), 2)).collect()]
    assert got == [1.01, 2.68, -1.01]


def test_exact_ratios(spark):
    df = spark.createDataFrame([(1, 3), (1, 8), (-1, 8), (5, 0), (200, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()]
    assert got == [0.33, 0.13, -0.13, None, 66.67]
    means = spark.createDataFrame([(0.015, 1), (None, 0)], "s double, n long")
    assert [r[0] for r in means.select(mean_half_up(F.col("s").cast("decimal(28,10)"), "n", 2)).collect()] == [0.02, None]


def test_grid_values_and_states(spark):
    df = spark.createDataFrame([("ERCO", "10.5"), ("CISO", ""), ("OTHER", "x"), ("erco", " 7 "), ("CISO", "n/a"), ("CISO", "NaN")], "r string, v string")
    got = [tuple(r) for r in df.select(grid_state("r"), lenient_number("v")).collect()]
    assert got == [("TX", 10.5), ("CA", None), ("NA", None), ("NA", 7.0), ("CA", None), ("CA", None)]
