"""Approximate aggregates with bounded memory per group.

Quantiles use Spark's mergeable quantile sketch; distinct drivers use
mergeable HLL sketches per station-day, unioned per state-day, so a hot
station or state never needs an exact distinct set in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000  # rank error at most n / 10000
HLL_LG_K = 14  # about 0.8% relative standard error


def session_quantiles(sessions_fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per station: exact session count, approximate p50 and p90 of duration and queue time."""
    s = sessions_fact.filter(F.col("station_id").isNotNull())
    g = s.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.percentile_approx("session_duration_minutes", [0.5, 0.9], accuracy).alias("_d"),
        F.percentile_approx("queue_minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "station_id", "sessions",
        F.col("_d")[0].cast("long").alias("duration_p50"), F.col("_d")[1].cast("long").alias("duration_p90"),
        F.col("_q")[0].cast("long").alias("queue_p50"), F.col("_q")[1].cast("long").alias("queue_p90"),
    )


def daily_active_drivers(sessions_fact: DataFrame, registry: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per state and day at known stations: session count and approximate distinct drivers."""
    per_station = (
        sessions_fact.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", F.col("session_date").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg(F.col("user_id"), lg_k).alias("_hll"))
    )
    per_state = per_station.join(registry.select("station_id", "state"), "station_id", "inner").groupBy("state", "metric_date").agg(
        F.sum("_n").cast("long").alias("sessions"), F.hll_union_agg("_hll", True).alias("_hll")
    )
    return per_state.select("state", "metric_date", "sessions", F.hll_sketch_estimate("_hll").cast("long").alias("active_drivers"))
