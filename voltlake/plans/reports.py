"""Operational reports: trends, fragile stations, risky station-days, state list, overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions import round_half_up
from voltlake.operators.ranking import top_k_per_group


def _states_filter(df: DataFrame, states) -> DataFrame:
    df = df.filter(F.col("state").isNotNull())
    return df.filter(F.col("state").isin(list(states))) if states is not None else df


def state_trend(station_daily: DataFrame, states=None) -> DataFrame:
    """Per state and date: sessions, failures and energy summed over stations."""
    g = _states_filter(station_daily, states).groupBy("state", "metric_date").agg(
        F.sum("session_count").cast("long").alias("session_count"),
        F.sum("failure_event_count").cast("long").alias("failure_event_count"),
        F.sum(F.col("total_energy_kwh").cast("decimal(28,10)")).alias("_e"),
    )
    return g.select("state", "metric_date", "session_count", "failure_event_count", round_half_up("_e", 2).alias("total_energy_kwh")).orderBy("state", "metric_date")


def fragile_stations(health: DataFrame, states=None, k: int = 12) -> DataFrame:
    """Per state, the k stations with the highest failure rate, then mean queue time."""
    order = [
        F.coalesce(F.col("failure_rate_per_100_sessions"), F.lit(0.0)).desc(),
        F.coalesce(F.col("avg_queue_minutes"), F.lit(0.0)).desc(),
        F.col("station_id").asc(),
    ]
    ranked = top_k_per_group(_states_filter(health, states), ["state"], order, k)
    return ranked.select(
        "state", "rank", "station_id", "failure_rate_per_100_sessions", "avg_queue_minutes", "total_sessions", "total_failures"
    )


def high_risk_station_days(predictions: DataFrame, stations: DataFrame, k: int = 12) -> DataFrame:
    """The k most recent, riskiest scored station-days across the network."""
    order = [
        F.col("metric_date").desc(),
        F.coalesce(F.col("predicted_failure_probability"), F.lit(0.0)).desc(),
        F.col("station_id").asc(),
    ]
    top = predictions.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    named = stations.select("station_id", "station_name", "city", "state").join(F.broadcast(ranked.select("station_id")), "station_id", "left_semi")
    return ranked.join(named.hint("merge"), "station_id", "left").select(  # a left join would broadcast all stations for k rows
        "rank", "station_id", "metric_date", "station_name", "city", "state", "predicted_failure_probability",
        "predicted_failure_flag",
    )


def available_states(stations: DataFrame) -> DataFrame:
    return stations.select("state").where(F.col("state").isNotNull()).distinct().orderBy("state")


def exploratory_summary(demand: DataFrame, failure: DataFrame) -> DataFrame:
    """Fourteen headline statistics over the demand and failure training rows."""

    def mean2(c):
        return F.round(F.avg(F.col(c).cast("decimal(28,10)")), 2).cast("double")

    d = demand.agg(
        F.count(F.lit(1)).alias("demand_rows"),
        F.count_distinct("state").alias("states"),
        F.min("metric_date").alias("demand_min_date"),
        F.max("metric_date").alias("demand_max_date"),
        mean2("session_count").alias("avg_daily_sessions"),
        mean2("total_energy_kwh").alias("avg_daily_energy_kwh"),
        mean2("avg_grid_demand_mw").alias("avg_grid_demand_mw"),
    )
    f = failure.agg(
        F.count(F.lit(1)).alias("failure_rows"),
        F.count_distinct("station_id").alias("stations"),
        F.min("metric_date").alias("failure_min_date"),
        F.max("metric_date").alias("failure_max_date"),
        F.sum("failure_target").alias("positive_failure_days"),
        F.round(F.avg(F.col("failure_target").cast("decimal(20,0)")) * 100, 2).cast("double").alias("failure_rate_pct"),
        mean2("avg_queue_minutes").alias("avg_queue_minutes"),
    )
    return d.crossJoin(f).select(
        F.col("demand_rows").cast("long"), F.col("failure_rows").cast("long"), F.col("states").cast("long"),
        F.col("stations").cast("long"), "demand_min_date", "demand_max_date", "failure_min_date", "failure_max_date",
        "avg_daily_sessions", "avg_daily_energy_kwh", "avg_grid_demand_mw",
        F.coalesce(F.col("positive_failure_days"), F.lit(0)).cast("long").alias("positive_failure_days"),
        "failure_rate_pct", "avg_queue_minutes",
    )


def network_overview(summary: DataFrame, recommendations: DataFrame) -> DataFrame:
    """A state's top recommendations next to the one-row headline summary."""
    s = summary.select("demand_rows", "failure_rows", "stations", "avg_daily_sessions", "failure_rate_pct")
    return recommendations.select("rank", "station_id", "station_name", "recommendation_score").crossJoin(F.broadcast(s))
