"""Exact half-away-from-zero rounding against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltlake.functions import mean_half_up, ratio_half_up


def py_round(x: Decimal, places: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()]
    want = [py_round(Decimal(n) / Decimal(d), 2) for n, d in pairs]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(-10**7, 10**7), min_size=1, max_size=6), min_size=1, max_size=50))
def test_mean_of_cents_matches_decimal(spark, groups):
    rows = [(g, v / 100.0) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g long, x double")
    agg = df.groupBy("g").agg(F.sum(F.col("x").cast("decimal(28,10)")).alias("s"), F.count("x").alias("n"))
    got = {r.g: r.m for r in agg.select("g", mean_half_up("s", "n", 2).alias("m")).collect()}
    want = {g: py_round(sum(Decimal(v) / 100 for v in vals) / len(vals), 2) for g, vals in enumerate(groups)}
    assert got == want
