"""Daily station downtime and availability from failure intervals.

A failure is down from its opening until its resolution (or opening plus
recorded downtime; a still-open failure with neither runs until the newest
instant in the failure table). Overlapping failures of one station are merged
first so concurrent faults on two ports are not counted twice, then each
merged interval is split at UTC midnights and its minutes summed per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MINUTES = 1440.0


def downtime_intervals(failure_fact: DataFrame) -> DataFrame:
    """(station_id, failure_event_id, start, end) with open failures closed at the newest instant seen."""
    as_of = failure_fact.agg(F.max(F.greatest("opened_at_utc", "resolved_at_utc")).alias("_as_of"))
    f = failure_fact.filter(F.col("station_id").isNotNull() & F.col("opened_at_utc").isNotNull()).crossJoin(F.broadcast(as_of))
    end = F.coalesce(
        F.col("resolved_at_utc"),
        F.timestamp_add("MINUTE", F.col("downtime_minutes"), F.col("opened_at_utc")),
        F.col("_as_of"),
    )
    return f.select("station_id", "failure_event_id", F.col("opened_at_utc").alias("start"), end.alias("end")).filter(
        F.col("end") > F.col("start")
    )


def merged_intervals(intervals: DataFrame) -> DataFrame:
    """Union of each station's intervals: (station_id, start, end, failures)."""
    w = Window.partitionBy("station_id").orderBy("start", "end", "failure_event_id")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn("_new", F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0))
    grouped = flagged.withColumn("_grp", F.sum("_new").over(w))
    return grouped.groupBy("station_id", "_grp").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count_distinct("failure_event_id").alias("failures")
    ).drop("_grp")


def station_downtime_daily(failure_fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered station and UTC day with downtime: failures open, minutes down, availability."""
    iv = downtime_intervals(failure_fact)
    merged = merged_intervals(iv)
    days = merged.select(
        "station_id", "start", "end",
        F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))).alias("day"),
    )
    day_start = F.to_timestamp(F.col("day"))
    overlap = (
        F.unix_micros(F.least(F.col("end"), F.timestamp_add("DAY", F.lit(1), day_start)))
        - F.unix_micros(F.greatest(F.col("start"), day_start))
    ) / 60_000_000.0
    per_day = days.groupBy("station_id", "day").agg(F.sum(overlap).alias("_mins"))
    counts = iv.select(
        "station_id", "failure_event_id",
        F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))).alias("day"),
    ).groupBy("station_id", "day").agg(F.count_distinct("failure_event_id").alias("failures_open"))
    out = per_day.join(counts, ["station_id", "day"]).join(registry.select("station_id", "state"), "station_id")
    return out.select(
        "station_id", "state", F.col("day").alias("metric_date"),
        F.col("failures_open").cast("long"),
        F.round("_mins", 2).alias("downtime_minutes"),
        F.round(100.0 * (1 - F.least(F.col("_mins"), F.lit(DAY_MINUTES)) / DAY_MINUTES), 2).alias("availability_pct"),
    )
