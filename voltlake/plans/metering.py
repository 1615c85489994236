"""Billed energy beside what the charger measured and what the battery took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions import parse_instant
from voltlake.operators.dedupe import tasks_for


def session_energy_audit(clean_sessions: DataFrame, telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per session: energy as billed, as metered from power readings, and as taken by the battery, in kWh.

    A reading's power holds until the next one, the last one's until the session ends, and the first
    one's also back to its start. Readings at one instant act as one with their mean power. Values that
    can't be known are null. Everything is keyed by session, so readings are shuffled once.
    """
    tasks = tasks_for(telemetry)
    start, end = parse_instant("session_start_utc"), parse_instant("session_end_utc")
    sessions = clean_sessions.select("session_id", "vehicle_id", "energy_kwh", "start_soc_pct", "end_soc_pct", start.alias("start"), end.alias("end")).repartition(tasks, "session_id")
    power = telemetry.where("power_kw IS NOT NULL").select("session_id", "telemetry_id", "power_kw", parse_instant("event_ts_utc").alias("at")).repartition(tasks, "session_id")
    within = sessions.select("session_id", "start", "end").join(power, "session_id").where("at >= start AND at < end")
    once = within.dropDuplicates(["session_id", "telemetry_id"])
    instants = once.groupBy("session_id", "start", "end", "at").agg(F.avg("power_kw").alias("kw"), F.count("*").alias("n"))
    in_time = Window.partitionBy("session_id").orderBy("at")
    since = F.when(F.row_number().over(in_time) == 1, F.col("start")).otherwise(F.col("at"))
    until = F.coalesce(F.lead("at").over(in_time), F.col("end"))
    hours = (F.unix_micros(until) - F.unix_micros(since)) / 3.6e9
    metered = instants.select("session_id", "n", (F.col("kw") * hours).alias("kwh")).groupBy("session_id").agg(F.sum("n").alias("readings"), F.sum("kwh").alias("metered_kwh"))
    charged = F.col("battery_kwh") * (F.col("end_soc_pct") - F.col("start_soc_pct")) / 100
    return (
        sessions.join(metered, "session_id", "left")
        .join(vehicles.select("vehicle_id", "battery_kwh"), "vehicle_id", "left")
        .select(
            "session_id", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), F.col("energy_kwh").alias("billed_kwh"), "metered_kwh",
            charged.alias("battery_kwh"), (F.col("energy_kwh") - F.col("metered_kwh")).alias("billed_minus_metered_kwh"),
        )
    )
