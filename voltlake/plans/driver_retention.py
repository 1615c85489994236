"""Weekly driver retention: how many drivers of a first-charge week still charge later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def driver_retention_weekly(sessions_fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per segment, Monday of the first charge and weeks since then: drivers who charged in that week.

    Sessions are reduced to one row per driver and week before anything is joined.
    """
    weeks = sessions_fact.where("session_date IS NOT NULL").select("user_id", F.trunc("session_date", "week").alias("week")).distinct()
    first = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    since = F.expr("datediff(week, cohort_week) div 7").cast("long").alias("weeks_since")
    active = (
        first.join(drivers.select("user_id", "driver_segment"), "user_id")
        .groupBy("driver_segment", "cohort_week", since)
        .agg(F.count("*").alias("active_drivers"))
    )
    # every driver of a cohort is active in its week 0
    cohort = F.max(F.when(F.col("weeks_since") == 0, F.col("active_drivers"))).over(Window.partitionBy("driver_segment", "cohort_week"))
    return active.withColumn("cohort_drivers", cohort).select(
        "driver_segment", "cohort_week", "weeks_since", "cohort_drivers", "active_drivers",
        (F.col("active_drivers") / F.col("cohort_drivers")).alias("retention"),
    )
