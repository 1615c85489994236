"""Whether repairs held: what happened at a port in the days after a failure was resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import parse_instant
from voltlake.plans.precursors import readings_within

FAULT = ["station_id", "port_number", "failure_code"]


def repair_outcomes(failures: DataFrame, tickets: DataFrame, telemetry: DataFrame, follow_up_days: int = 7, high_loss_pct: int = 2) -> DataFrame:
    """Per resolved failure: how it was resolved, whether the same fault came back to the port, and its packet loss since.

    The follow-up starts when the failure was resolved. A failure without a readable time of
    resolution has no row. The resolution is that of its ticket closed last (of equals, the
    greatest ticket_id). Null stations, ports and codes match nothing.
    """
    length = follow_up_days * 86_400
    span = lambda c: F.floor(F.unix_seconds(c) / length)
    resolved = failures.select("failure_event_id", *FAULT, parse_instant("resolved_at_utc").alias("since")).where("since IS NOT NULL")
    resolved = resolved.withColumn("until", F.col("since") + F.make_dt_interval(days=F.lit(follow_up_days)))

    closed = tickets.select("failure_event_id", parse_instant("closed_at_utc").alias("closed"), "ticket_id", "resolution_code").where("closed IS NOT NULL")
    resolution = closed.groupBy("failure_event_id").agg(F.max_by("resolution_code", F.struct("closed", "ticket_id")).alias("resolution_code"))

    # a follow-up touches two spans of its own length, so faults meet only those of the same weeks
    opened = failures.select(F.col("failure_event_id").alias("other"), *FAULT, parse_instant("opened_at_utc").alias("opened")).withColumn("span", span(F.col("opened")))
    repeats = (
        resolved.withColumn("span", F.explode(F.array(span(F.col("since")), span(F.col("since")) + 1)))
        .join(opened, [*FAULT, "span"])
        .where("opened >= since AND opened < until AND other <> failure_event_id")
        .groupBy("failure_event_id")
        .agg(F.count("*").alias("repeat_failures"))
    )
    loss = readings_within(resolved, telemetry).select("failure_event_id", F.col("exact_loss").alias("lost"), F.col("loss_known").alias("n"))
    joined = resolved.join(resolution, "failure_event_id", "left").join(repeats, "failure_event_id", "left").join(loss.where("n > 0"), "failure_event_id", "left")
    return joined.select(
        "failure_event_id", *FAULT, "resolution_code", F.coalesce("repeat_failures", F.lit(0)).cast("long").alias("repeat_failures"),
        (F.col("lost").cast("double") / F.col("n")).alias("avg_packet_loss_pct"), (F.col("lost") > F.col("n") * high_loss_pct).alias("packet_loss_high"),
    )
