"""Versions of every station's directory listing over all pulls, kept in a store that grows pull by pull."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.sources.feeds import flatten_stations
from voltlake.sources.publish import latest_complete_run, mark_complete, new_run_dir


def _listings(feed: DataFrame) -> DataFrame:
    """(source_station_id, snapshot_id, v): what each pull says of each station; of differing rows, the least counts."""
    rows = flatten_stations(feed.where("id IS NOT NULL"), keep=("snapshot_id",))
    values = [c for c in rows.columns if c not in ("source_station_id", "snapshot_id")]
    return rows.groupBy("source_station_id", "snapshot_id").agg(F.min(F.struct(*values)).alias("v"))


def _with_new_pulls(runs: DataFrame, listings: DataFrame, known: list[str], new: list[str]) -> DataFrame:
    """Runs of equal listings after new pulls came in anywhere in the order of pulls.

    ``runs(source_station_id, first, last, v)`` cover the known pulls from first to last. A
    new pull between those cuts the run; then pieces that follow each other and are equal join.
    """
    order = sorted({*known, *new})
    number = F.create_map(*[F.lit(x) for k, name in enumerate(order) for x in (name, k)]) if order else None
    cuts = F.array(*[F.lit(order.index(name)) for name in new])
    placed = runs.select("source_station_id", number[F.col("first")].alias("a"), number[F.col("last")].alias("b"), "v")
    inside = F.filter(cuts, lambda k: (k > F.col("a")) & (k < F.col("b")))
    pieces = F.arrays_zip(
        F.concat(F.array("a"), F.transform(inside, lambda k: k + 1)).alias("a"), F.concat(F.transform(inside, lambda k: k - 1), F.array("b")).alias("b")
    )
    kept = placed.select("source_station_id", "v", F.explode(pieces).alias("p")).select("source_station_id", "p.a", "p.b", "v").where("a <= b")
    fresh = listings.select("source_station_id", number[F.col("snapshot_id")].alias("a"), number[F.col("snapshot_id")].alias("b"), "v")
    station = Window.partitionBy("source_station_id").orderBy("a")
    goes_on = (F.lag("b").over(station) == F.col("a") - 1) & F.lag("v").over(station).eqNullSafe(F.col("v"))
    versions = kept.union(fresh).withColumn("start", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("start").over(station))
    joined = versions.groupBy("source_station_id", "version", "v").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    names = F.array(*[F.lit(name) for name in order])
    return joined.select("source_station_id", F.get(names, F.col("a")).alias("first"), F.get(names, F.col("b")).alias("last"), "v")


def merge_directory_history(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Merges the pulls of ``feed`` that the store doesn't have yet and returns the whole history.

    One row per version: successive pulls that list a station with the same values. valid_to_snapshot_id is
    the first pull without the version, null while it is current. Rows without an id are ignored. Pulls may
    arrive late, in any order or twice. Every merge writes a new, complete-marked table, so one that dies changes nothing.
    """
    newest = latest_complete_run(spark, store)
    known = [r[0] for r in spark.read.parquet(os.path.join(newest, "pulls")).collect()] if newest else []
    new = sorted(r[0] for r in feed.select("snapshot_id").distinct().collect() if r[0] not in set(known))
    if new or not newest:
        listings = _listings(feed.where(F.col("snapshot_id").isin(new)))
        runs = spark.read.parquet(os.path.join(newest, "runs")) if newest else listings.limit(0).select("source_station_id", F.col("snapshot_id").alias("first"), F.col("snapshot_id").alias("last"), "v")
        newest = new_run_dir(store)
        (_with_new_pulls(runs, listings, known, new) if new else runs).write.parquet(os.path.join(newest, "runs"))
        spark.createDataFrame([(name,) for name in known + new], "snapshot_id string").coalesce(1).write.parquet(os.path.join(newest, "pulls"))
        mark_complete(spark, newest)
    order = sorted(known + new)
    after = spark.createDataFrame(list(zip(order, [*order[1:], None])), "last string, valid_to_snapshot_id string")
    runs = spark.read.parquet(os.path.join(newest, "runs")).join(F.broadcast(after), "last")
    return runs.select("source_station_id", F.col("first").alias("valid_from_snapshot_id"), "valid_to_snapshot_id", F.col("valid_to_snapshot_id").isNull().alias("is_current"), "v.*")
