"""Connector demand mix: which connector types drivers charge with, per state.

Per registry state and session connector type at known stations: sessions,
energy (exact decimal sum, 2 places) and the share of the state's sessions
(half away from zero, 2 places). Sessions are reduced per station and
connector first; the state totals come from a window over the small
(state, connector) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions import exact_sum, ratio_half_up, round_half_up


def connector_demand_mix(clean_sessions: DataFrame, registry: DataFrame) -> DataFrame:
    per_station = (
        clean_sessions.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", "connector_type")
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("energy_kwh").alias("_e"))
    )
    per_state = (
        per_station.join(registry.select("station_id", "state"), "station_id", "inner")
        .groupBy("state", "connector_type")
        .agg(F.sum("_n").alias("_n"), F.sum("_e").alias("_e"))
    )
    total = F.sum("_n").over(Window.partitionBy("state"))
    return per_state.select(
        "state", "connector_type",
        F.col("_n").cast("long").alias("sessions"),
        round_half_up("_e", 2).alias("total_energy_kwh"),
        ratio_half_up(F.col("_n") * 100, total, 2).alias("share_of_state_sessions_pct"),
    )
