"""Hourly port utilization from session intervals.

Each clean session occupies one port from its start to its end instant. The
interval is split at UTC hour boundaries (a session spans a handful of hours,
so the split is bounded per row), busy minutes are summed per station and
hour, and divided by the port-minutes the station offers in an hour.
Sessions without a valid interval (missing times, end at or before start)
occupy nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import ratio_half_up

MICROS_PER_MINUTE = 60_000_000


def port_utilization_hourly(sessions_fact: DataFrame, registry: DataFrame) -> DataFrame:
    s = sessions_fact.filter(
        F.col("station_id").isNotNull()
        & F.col("session_start_utc").isNotNull()
        & F.col("session_end_utc").isNotNull()
        & (F.col("session_end_utc") > F.col("session_start_utc"))
    ).select("station_id", F.col("session_start_utc").alias("s"), F.col("session_end_utc").alias("e"))
    hours = s.select(
        "station_id", "s", "e",
        F.explode(
            F.sequence(F.date_trunc("hour", "s"), F.date_trunc("hour", F.col("e") - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start"),
    )
    overlap = (
        F.unix_micros(F.least(F.col("e"), F.col("hour_start") + F.expr("INTERVAL 1 HOUR")))
        - F.unix_micros(F.greatest(F.col("s"), F.col("hour_start")))
    )
    busy = hours.groupBy("station_id", "hour_start").agg(
        F.sum(overlap).alias("_us"), F.count(F.lit(1)).alias("sessions_active")
    )
    reg = registry.select("station_id", "state", "port_count")
    out = busy.join(reg, "station_id", "inner")
    ports = F.greatest(F.coalesce(F.col("port_count"), F.lit(1)), F.lit(1))
    # exact half-away-from-zero rounding on microsecond totals
    return out.select(
        "station_id", "state", "hour_start",
        F.col("sessions_active").cast("long"),
        ratio_half_up("_us", F.lit(MICROS_PER_MINUTE), 2).alias("busy_port_minutes"),
        ratio_half_up(F.col("_us") * 100, ports * 60 * MICROS_PER_MINUTE, 2).alias("utilization_pct"),
    )
