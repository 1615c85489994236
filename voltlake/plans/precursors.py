"""What a failing port reported in a span of time, such as the week before each failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions import as_exact, parse_instant

MINUTE = 60_000_000
#: Lengths in microseconds of the blocks that readings are summed up in; each divides the next.
BLOCKS = [MINUTE, 5 * MINUTE, 30 * MINUTE, 180 * MINUTE, 1440 * MINUTE]
PORT = ["station_id", "port_number"]


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """Sums up readings, or sums of them, per key."""
    sums = [F.sum(c).alias(c) for c in ("readings", "degraded", "loss", "exact_loss", "loss_known")]
    return rows.groupBy(*keys).agg(*sums, F.max("hottest").alias("hottest"), F.max("last").alias("last"))


def _whole_blocks(start: Column, end: Column) -> Column:
    """(length, block) of the longest blocks that together fill the whole minutes from ``start`` to ``end``."""
    none = F.array().cast("array<bigint>")
    blocks = lambda lo, hi: F.when(lo < hi, F.sequence(lo, hi - 1)).otherwise(none)
    parts = []
    for length, longer in zip(BLOCKS, [*BLOCKS[1:], None]):
        lo, hi = F.ceil(start / length), F.floor(end / length)
        inside = blocks(lo, hi)
        if longer:
            first, last = F.ceil(start / longer), F.floor(end / longer)
            each = longer // length
            inside = F.when(first < last, F.concat(blocks(lo, first * each), blocks(last * each, hi))).otherwise(inside)
        named = F.lit(length).cast("long").alias("length")
        parts.append(F.transform(inside, lambda b: F.struct(named, b.alias("block"))))
    return F.concat(*parts)


def readings_within(spans: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per failure: sums over what its port reported from ``since`` until before ``until``; none without readings.

    A busy port has many failures and many readings in the same week, so these don't
    meet one by one. Readings are summed up in blocks of a minute to a day, a span takes the few
    blocks that fill it, and only the minutes at its two ends are compared reading by reading.
    Repeated readings count once.
    """
    start, end = F.unix_micros("since"), F.unix_micros("until")
    windows = spans.where("since < until").select("failure_event_id", *PORT, start.alias("start"), end.alias("end")).distinct()
    loss = F.col("packet_loss_pct")
    readings = (
        telemetry.join(windows.select(*PORT).distinct(), PORT, "left_semi")
        .select("telemetry_id", *PORT, "heartbeat_status", "connector_temperature_c", "packet_loss_pct", parse_instant("event_ts_utc").alias("last"))
        .where("last IS NOT NULL")
        .dropDuplicates(["telemetry_id"])
        .select(
            *PORT, "last", F.unix_micros("last").alias("at"), F.floor(F.unix_micros("last") / MINUTE).alias("minute"), F.lit(1).cast("long").alias("readings"),
            F.coalesce(F.col("heartbeat_status") == "degraded", F.lit(False)).cast("long").alias("degraded"), F.col("connector_temperature_c").alias("hottest"),
            loss.alias("loss"), as_exact(loss).alias("exact_loss"), loss.isNotNull().cast("long").alias("loss_known"),
        )
    )
    lengths = F.explode(F.array(*[F.lit(x).cast("long") for x in BLOCKS]))
    minutes = _merged(readings, *PORT, "minute").withColumn("length", lengths)
    blocks = _merged(minutes.withColumn("block", F.floor(F.col("minute") * MINUTE / F.col("length"))), *PORT, "length", "block")
    filled = windows.select("failure_event_id", *PORT, F.inline(_whole_blocks(F.col("start"), F.col("end")))).hint("merge")  # many more rows than failures
    whole = blocks.join(filled, [*PORT, "length", "block"])

    edges = F.explode(F.array_distinct(F.array(*[F.floor(F.col(c) / MINUTE) for c in ("start", "end")])))
    # a minute that lies wholly in the span is among the blocks
    cut = windows.withColumn("minute", edges).where(f"start > minute * {MINUTE} OR end < (minute + 1) * {MINUTE}")
    partial = readings.join(cut, [*PORT, "minute"]).where("at >= start AND at < end")
    columns = ["failure_event_id", "readings", "degraded", "loss", "exact_loss", "loss_known", "hottest", "last"]
    return _merged(whole.select(*columns).union(partial.select(*columns)), "failure_event_id")


def failure_precursor_telemetry(failures: DataFrame, telemetry: DataFrame, lookback_hours: int = 168) -> DataFrame:
    """Per failure: readings of its station and port in the ``lookback_hours`` before it opened."""
    events = failures.select("failure_event_id", "station_id", "port_number", "failure_code", parse_instant("opened_at_utc").alias("until"))
    since = F.col("until") - F.make_dt_interval(hours=F.lit(lookback_hours))
    seen = readings_within(events.withColumn("since", since), telemetry).select(
        "failure_event_id", "readings", F.col("degraded").alias("degraded_readings"), F.col("hottest").alias("max_connector_temperature_c"),
        F.when(F.col("loss_known") > 0, F.col("loss") / F.col("loss_known")).alias("avg_packet_loss_pct"), F.col("last").alias("last_reading_ts_utc"),
    )
    return events.drop("until").join(seen, "failure_event_id", "left").fillna(0, ["readings", "degraded_readings"])
