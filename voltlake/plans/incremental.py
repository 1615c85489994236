"""Incremental refresh of the station-day mart from batches of sessions.

Every delivered session row is kept (one folder per batch, so re-writing a
batch replaces only it) with a digest that tells its versions apart. A batch
touches the station-days of every version of its session ids; only those are
recomputed, from the deliveries of their dates, and only their dates are written
again. A session whose versions disagree is noted as disputed when the second
version arrives, and counts nowhere from then on. Station-days left without clean
sessions disappear. Each applied batch id is recorded after its part of the
mart is marked complete, so applying a batch twice changes nothing, also after
a crash between the two steps.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from voltlake.functions import date_prefix
from voltlake.operators.dedupe import row_hash
from voltlake.plans import marts, warehouse
from voltlake.sources.publish import mark_complete, path_exists
from voltlake.sources.schemas import CHARGE_SESSIONS

DIGEST = StructField("_digest", StructType([StructField("a", LongType()), StructField("b", LongType())]))
DELIVERIES = StructType([*CHARGE_SESSIONS.fields, DIGEST, StructField("batch", StringType()), StructField("_d", DateType())])
STATION_DAY = ["station_id", "metric_date"]


def _matching(rows: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """A semi or anti join on equal columns, where null equals null."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & rows[c].eqNullSafe(others[c])
    return rows.join(others, condition, how)


def _on_dates(column: str, dates: list) -> Column:
    """Whether a date column holds one of ``dates``; None stands for null."""
    known = F.col(column).isin([d for d in dates if d is not None])
    return known | F.col(column).isNull() if None in dates else known


class StationDailyStore:
    """A published station-day mart kept current by batch upserts."""

    def __init__(self, spark: SparkSession, root: str, registry: DataFrame, queue_fact: DataFrame, failure_fact: DataFrame):
        self.spark = spark
        self.root = root
        self.registry = registry
        self.queue = queue_fact
        self.failures = failure_fact

    # layout
    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _applied(self, batch_id: str) -> str:
        return self._path("applied", f"batch={batch_id}")

    def _versions(self) -> list[int]:
        """The complete versions, oldest first; each holds the dates that one batch changed."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self._path("mart"))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = str(st.getPath().getName())
            if name.startswith("v=") and path_exists(self.spark, os.path.join(str(st.getPath()), "_RUN_COMPLETE")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame:
        """The mart: each date as the newest complete version that changed it left it (empty before the first batch)."""
        schema = self._mart_schema()
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], schema)
        version = StructField("v", IntegerType())
        changed = self.spark.read.schema(StructType([schema["metric_date"], version])).parquet(self._path("changed_dates"))
        newest = changed.where(F.col("v").isin(versions)).groupBy("metric_date").agg(F.max("v").alias("v"))
        rows = self.spark.read.schema(StructType([*schema.fields, version])).parquet(self._path("mart"))
        return _matching(rows, newest, ["metric_date", "v"], "left_semi").select(schema.names)

    def _mart_schema(self) -> StructType:
        empty = self.spark.createDataFrame([], CHARGE_SESSIONS)
        return marts.station_daily_metrics(
            warehouse.fact_charging_sessions(empty), self.registry, self.queue, self.failures
        ).schema

    def quarantine(self) -> DataFrame:
        """Every stored delivery of session ids whose deliveries disagree."""
        return _matching(self._deliveries(), self._disputed(), ["session_id"], "left_semi").select(CHARGE_SESSIONS.names)

    def is_applied(self, batch_id: str) -> bool:
        return path_exists(self.spark, os.path.join(self._applied(batch_id), "_RUN_COMPLETE"))

    def _deliveries(self) -> DataFrame:
        return self.spark.read.schema(DELIVERIES).parquet(self._path("deliveries"))

    def _disputed(self) -> DataFrame:
        return self.spark.read.schema("session_id string").parquet(self._path("disputed")).select("session_id")

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Upserts the station-days touched by ``batch``; a no-op for an applied batch id.

        Of all deliveries, only ids, stations, dates and digests are read, once, to find
        other versions of the batch's sessions. Whole rows are read and mart rows
        written only for the dates on which these versions lie.
        """
        if self.is_applied(batch_id):
            return
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in CHARGE_SESSIONS.fields])
        rows.withColumn("_digest", row_hash(rows.columns)).withColumn("_d", date_prefix("session_start_utc")).hint("rebalance", "_d").write.mode(
            "overwrite"
        ).partitionBy("_d").parquet(self._path("deliveries", f"batch={batch_id}"))
        deliveries = self._deliveries()
        arrived = deliveries.where(F.col("batch") == batch_id).select("session_id").distinct()
        thin = deliveries.select("session_id", "station_id", F.col("_d").alias("metric_date"), "_digest")
        versions = _matching(thin, arrived, ["session_id"], "left_semi").distinct().cache()
        versions.groupBy("session_id").agg(F.min("_digest").alias("lo"), F.max("_digest").alias("hi")).where("lo <> hi").select(
            "session_id"
        ).write.mode("overwrite").parquet(self._path("disputed", f"batch={batch_id}"))

        affected = versions.select(STATION_DAY).distinct()
        # the touched dates: bounded by the calendar, used to prune date partitions
        dates = [r[0] for r in affected.select("metric_date").distinct().collect()]
        there = deliveries.where(_on_dates("_d", dates)).withColumn("metric_date", F.col("_d"))
        there = _matching(there, affected, STATION_DAY, "left_semi")
        clean = _matching(there, self._disputed(), ["session_id"], "left_anti").dropDuplicates(["session_id"]).select(CHARGE_SESSIONS.names)
        fresh = marts.station_daily_metrics(warehouse.fact_charging_sessions(clean), self.registry, self.queue, self.failures)
        kept = _matching(self.current().where(_on_dates("metric_date", dates)), affected, STATION_DAY, "left_anti")

        version = f"v={(self._versions() or [0])[-1] + 1}"
        out = self._path("mart", version)
        kept.unionByName(fresh).hint("rebalance", "metric_date").write.mode("overwrite").partitionBy("metric_date").parquet(out)
        affected.select("metric_date").distinct().write.mode("overwrite").parquet(self._path("changed_dates", version))
        mark_complete(self.spark, out)
        marker_dir = self._applied(batch_id)
        self.spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("overwrite").parquet(marker_dir)
        mark_complete(self.spark, marker_dir)
        versions.unpersist()
