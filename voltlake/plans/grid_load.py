"""Hourly charging energy per state beside the demand on the state's grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def charging_load_vs_grid(sessions_fact: DataFrame, registry: DataFrame, grid_history: DataFrame) -> DataFrame:
    """Spreads each session's energy evenly over its time, cut at whole UTC hours.

    Sessions at unknown stations, without energy or a positive duration don't count.
    Energy is summed per station and hour before states and grid demand are joined.
    """
    counted = sessions_fact.where("energy_kwh >= 0 AND session_end_utc > session_start_utc").select(
        "station_id", "energy_kwh", F.unix_micros("session_start_utc").alias("s"), F.unix_micros("session_end_utc").alias("e")
    )
    hour = 3_600_000_000
    split = counted.select("*", F.explode(F.expr(f"sequence(floor(s / {hour}), floor((e - 1) / {hour}))")).alias("h"))
    share = (F.least("e", (F.col("h") + 1) * hour) - F.greatest("s", F.col("h") * hour)) / (F.col("e") - F.col("s"))
    stations = split.groupBy("station_id", "h").agg(F.count("*").alias("n"), F.sum(F.col("energy_kwh") * share).alias("kwh"))
    load = (
        stations.join(registry.select("station_id", "state"), "station_id")
        .groupBy("state", F.timestamp_seconds(F.col("h") * 3600).alias("hour_utc"))
        .agg(F.sum("n").alias("active_sessions"), F.sum("kwh").alias("charging_energy_kwh"))
    )
    demand = grid_history.where("value_type = 'D' AND state <> 'NA'").select("state", F.col("period_utc").alias("hour_utc"), F.col("value").cast("double").alias("grid_demand_mwh"))
    percent = 100 * F.col("charging_energy_kwh") / 1000 / F.col("grid_demand_mwh")
    return load.join(demand, ["state", "hour_utc"], "left").withColumn("charging_share_pct", F.when(F.col("grid_demand_mwh") != 0, percent))
