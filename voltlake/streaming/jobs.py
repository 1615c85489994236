"""Streaming jobs over file sources, resumable from a checkpoint.

* ``station_daily_stream``: each micro-batch of sessions is upserted into a
  :class:`~voltlake.plans.incremental.StationDailyStore` keyed by the epoch
  id, so a replayed epoch after a restart changes nothing.
* ``telemetry_health_stream``: each micro-batch is compared with the stored
  telemetry ids of its own dates, and what is new is added to per-station totals.
* ``queue_pressure_stream``: one-hour event-time windows per station.
  No watermark is set, because late events must still update their hour; the
  state holds one aggregate row per station-hour, never raw events.

The queue job writes each micro-batch's changed rows into a published table by
key (update mode + newest-wins merge in ``foreachBatch``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import date_prefix, exact_sum, mean_half_up, parse_instant
from voltlake.operators.dedupe import tasks_for
from voltlake.operators.merge import newest_wins
from voltlake.plans.incremental import StationDailyStore
from voltlake.session import shared_dir
from voltlake.sources.publish import COMPLETE_MARKER, is_folder, latest_complete_run, mark_complete, path_exists
from voltlake.sources.schemas import CHARGE_SESSIONS, QUEUE_EVENTS, TELEMETRY_EVENTS


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of a table's files: ``folder`` holds either files that match ``glob`` or a folder of part files by that name."""
    if glob and "*" not in glob and is_folder(spark, os.path.join(folder, glob)):
        folder, glob = os.path.join(folder, glob), "*.parquet"
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


class KeyedTable:
    """A published table that each micro-batch updates by key (newest values win).

    The table is partitioned by ``partition_by``, and an epoch rewrites only the
    partitions its changed rows touch: old rows of those partitions are merged
    with the changes, checkpointed, and written with dynamic partition
    overwrite. Merging carries whole aggregate values, so replaying an epoch
    after a restart writes the same rows again.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], partition_by: str):
        self.spark, self.path, self.keys, self.partition_by = spark, os.path.join(root, "table"), keys, partition_by

    def latest(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if path_exists(self.spark, self.path) else None

    def current(self, columns: str) -> DataFrame:
        """The newest table; an empty one with these columns while nothing has arrived."""
        found = self.latest()
        return self.spark.createDataFrame([], columns) if found is None else found

    def merge(self, changed: DataFrame, epoch: int) -> None:
        shared_dir(self.spark)
        part = self.partition_by
        changed = changed.cache()
        # partition values touched by this micro-batch (days of its windows): a short list
        touched = [r[0] for r in changed.select(part).distinct().collect()]
        if touched:
            rows = changed.withColumn("_v", F.lit(1))
            prev = self.latest()
            if prev is not None:
                rows = prev.filter(F.col(part).isin(touched)).withColumn("_v", F.lit(0)).unionByName(rows)
            merged = newest_wins(rows, self.keys, "_v").drop("_v").checkpoint(eager=True)
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.path)
        changed.unpersist()


def _run(query_builder, checkpoint: str, available_now: bool = True):
    w = query_builder.option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if available_now else w).start()
    if available_now:
        q.awaitTermination()
    return q


def station_daily_stream(
    spark: SparkSession, source_folder: str, store: StationDailyStore, checkpoint: str, glob: str | None = None,
    max_files: int | None = None, available_now: bool = True,
):
    """Keeps the station-day mart current as session files arrive."""
    stream = file_stream(spark, source_folder, CHARGE_SESSIONS, glob, max_files)

    def upsert(batch: DataFrame, epoch: int) -> None:
        store.apply(batch, f"epoch-{epoch}")

    return _run(stream.writeStream.foreachBatch(upsert), checkpoint, available_now)


def reading_day() -> Column:
    """The date of a reading as text."""
    return F.coalesce(date_prefix("event_ts_utc").cast("string"), F.lit("unknown"))


def readings_once(batch: DataFrame) -> DataFrame:
    """Each reading of a batch once, with its day and what health totals need.

    Nearly all ids differ, so copies are sent to one task before they are compared.
    """
    needed = batch.select("telemetry_id", "station_id", "heartbeat_status", "packet_loss_pct", "connector_temperature_c", "event_ts_utc", reading_day().alias("day"))
    return needed.repartition(tasks_for(batch), "telemetry_id").dropDuplicates(["telemetry_id"])


class TelemetryHealth:
    """Running health per station, over readings that count once however often they arrive.

    The ids of counted readings lie in one folder per date of the reading. As repeats are
    verbatim, a batch needs only the ids of its own dates; nothing stays in memory
    between batches. Totals are written whole for each epoch (one row per station). A
    replayed epoch finds its totals complete; if it was cut off before, its own ids don't count as known.
    """

    TOTALS = (
        "station_id string, readings long, degraded_readings long, packet_loss decimal(38,10), packet_losses long, "
        "max_connector_temperature_c double, last_event_ts timestamp"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.ids, self.totals = spark, os.path.join(root, "ids"), os.path.join(root, "totals")

    def _totals(self) -> DataFrame:
        done = latest_complete_run(self.spark, self.totals)
        return self.spark.read.schema(self.TOTALS).parquet(done) if done else self.spark.createDataFrame([], self.TOTALS)

    def _known(self, days: list[str], epoch: int) -> DataFrame:
        """The ids that other epochs counted on these days."""
        folders = [f for f in (os.path.join(self.ids, f"day={day}") for day in days) if path_exists(self.spark, f)]
        columns = "telemetry_id string, day string, epoch long"
        if not folders:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).option("basePath", self.ids).parquet(*folders).where(F.col("epoch") != epoch)

    def update(self, batch: DataFrame, epoch: int) -> None:
        out = os.path.join(self.totals, f"epoch={epoch:012d}")
        if path_exists(self.spark, os.path.join(out, COMPLETE_MARKER)):
            return
        rows = readings_once(batch)
        days = [r[0] for r in batch.select(reading_day()).distinct().collect()]  # bounded by the calendar
        known = self._known(days, epoch)
        fresh = rows.join(known, (rows["day"] == known["day"]) & rows["telemetry_id"].eqNullSafe(known["telemetry_id"]), "left_anti").cache()
        fresh.select("telemetry_id", "day", F.lit(epoch).cast("long").alias("epoch")).hint("rebalance", "day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("day", "epoch").parquet(self.ids)
        added = fresh.groupBy("station_id").agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("heartbeat_status") == "degraded").alias("degraded_readings"),
            exact_sum("packet_loss_pct").alias("packet_loss"),
            F.count("packet_loss_pct").alias("packet_losses"),
            F.max("connector_temperature_c").alias("max_connector_temperature_c"),
            F.max(parse_instant("event_ts_utc")).alias("last_event_ts"),
        )
        sums, peaks = ("readings", "degraded_readings", "packet_loss", "packet_losses"), ("max_connector_temperature_c", "last_event_ts")
        total = self._totals().unionByName(added).groupBy("station_id").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in peaks])
        total.withColumn("packet_loss", F.col("packet_loss").cast("decimal(38,10)")).write.mode("overwrite").parquet(out)
        mark_complete(self.spark, out)
        fresh.unpersist()

    def current(self) -> DataFrame:
        """The health of every station that has reported; empty while nothing has arrived."""
        return self._totals().select(
            "station_id", "readings", "degraded_readings", mean_half_up("packet_loss", "packet_losses", 3).alias("avg_packet_loss_pct"),
            "max_connector_temperature_c", "last_event_ts",
        )


def telemetry_health_stream(
    spark: SparkSession, source_folder: str, health: TelemetryHealth, checkpoint: str, glob: str | None = None,
    max_files: int | None = None, available_now: bool = True,
):
    """Keeps per-station health current as telemetry files arrive."""
    stream = file_stream(spark, source_folder, TELEMETRY_EVENTS, glob, max_files)
    return _run(stream.writeStream.foreachBatch(health.update), checkpoint, available_now)


def queue_pressure_updates(stream: DataFrame) -> DataFrame:
    ts = parse_instant("event_ts_utc")
    g = stream.withColumn("_ts", ts).filter(F.col("_ts").isNotNull()).groupBy(
        "station_id", F.window("_ts", "1 hour").alias("_w")
    ).agg(
        F.count(F.lit(1)).alias("queue_events"), F.max("queue_depth").alias("max_queue_depth"),
        F.sum("estimated_wait_minutes").alias("_ws"), F.count("estimated_wait_minutes").alias("_wn"),
    )
    return g


def queue_pressure_view(updates: DataFrame) -> DataFrame:
    from voltlake.functions import ratio_half_up

    return updates.select(
        "station_id", F.col("_w.start").alias("window_start"), F.col("queue_events").cast("long"),
        F.col("max_queue_depth").cast("long"), ratio_half_up("_ws", "_wn", 2).alias("avg_wait_minutes"),
        F.to_date(F.col("_w.start")).alias("window_date"),
    )


def queue_pressure_stream(
    spark: SparkSession, source_folder: str, table: KeyedTable, checkpoint: str, glob: str | None = None,
    max_files: int | None = None, available_now: bool = True,
):
    stream = file_stream(spark, source_folder, QUEUE_EVENTS, glob, max_files)
    updates = queue_pressure_view(queue_pressure_updates(stream))
    return _run(updates.writeStream.outputMode("update").foreachBatch(lambda df, e: table.merge(df, e)), checkpoint, available_now)
