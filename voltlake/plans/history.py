"""Merged feed history: every pull upserted, newest snapshot wins per key.

Grid and weather pulls overlap and revise recent hours. Instead of keeping
only the newest pull, the history keeps, per key, the row of the greatest
snapshot that holds it. Merging is a union followed by a newest-wins
reduction, so re-merging a snapshot changes nothing and merge order does not
matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import exact_sum, hour_text_to_ts, mean_half_up, parse_instant
from voltlake.operators.merge import newest_wins
from voltlake.plans import marts
from voltlake.sources.feeds import flatten_grid, flatten_weather
from voltlake.session import shared_dir
from voltlake.sources.publish import path_exists
from voltlake.sources.schemas import WEATHER_MEASURES

GRID_KEYS = ["respondent", "period_utc", "value_type"]
WEATHER_KEYS = ["station_group", "observation_ts_utc"]


def grid_pull_rows(grid_feed: DataFrame) -> DataFrame:
    """Flattened grid rows of every pull, keyed and versioned by snapshot."""
    rows = flatten_grid(grid_feed, keep=("snapshot_id",))
    return rows.select(
        "respondent", hour_text_to_ts("period_utc").alias("period_utc"), "value_type", "state", "value", "snapshot_id"
    )


def merge_grid_history(grid_feed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per (respondent, hour, type): the value of the newest pull that holds it."""
    rows = grid_pull_rows(grid_feed)
    if history is not None:
        rows = history.select(*rows.columns).unionByName(rows)
    return newest_wins(rows, GRID_KEYS, "snapshot_id")


def weather_pull_rows(weather_feed: DataFrame) -> DataFrame:
    rows = flatten_weather(weather_feed, keep=("snapshot_id",))
    return rows.select(
        "station_group", parse_instant("observation_ts_utc").alias("observation_ts_utc"), "state",
        *WEATHER_MEASURES, "snapshot_id",
    )


def merge_weather_history(weather_feed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per (location group, hour): the forecast of the newest pull that holds the hour."""
    rows = weather_pull_rows(weather_feed)
    if history is not None:
        rows = history.select(*rows.columns).unionByName(rows)
    return newest_wins(rows, WEATHER_KEYS, "snapshot_id")


class FeedHistory:
    """A merged history on disk, partitioned by date, with a list of the pulls that it holds.

    ``merge`` reads only pulls that aren't listed yet and rewrites only the dates they speak of. The
    list grows last: a merge that dies is repeated by the next one, which gives the same rows.
    """

    def __init__(self, spark: SparkSession, root: str, flatten, keys: list[str]):
        self.spark, self.flatten, self.keys = spark, flatten, keys
        self.table, self.pulls = os.path.join(root, "table"), os.path.join(root, "pulls")

    def merged_pulls(self) -> list[str]:
        return sorted(r[0] for r in self.spark.read.parquet(self.pulls).collect()) if path_exists(self.spark, self.pulls) else []

    def merge(self, feed: DataFrame) -> DataFrame:
        """Takes in the feed's new pulls and returns the whole history."""
        shared_dir(self.spark)
        new = sorted({r[0] for r in feed.select("snapshot_id").distinct().collect()} - set(self.merged_pulls()))
        first = not path_exists(self.spark, self.pulls)
        if new or first:
            rows = self.flatten(feed.where(F.col("snapshot_id").isin(new)))
            time = next(k for k in self.keys if k.endswith("_utc"))
            day = F.coalesce(F.to_date(time).cast("string"), F.lit("none")).alias("day")
            if not first:
                days = [r[0] for r in rows.select(day).distinct().collect()]
                known = self.spark.read.parquet(self.table).where(F.col("day").cast("string").isin(days))
                rows = known.drop("day").unionByName(rows)
            # the checkpoint separates reading the old partitions from replacing them
            dated = newest_wins(rows, self.keys, "snapshot_id").select("*", day).checkpoint().hint("rebalance", "day")
            dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.table)
            if new:
                self.spark.createDataFrame([(name,) for name in new], "snapshot_id string").coalesce(1).write.mode("append").parquet(self.pulls)
        return self.spark.read.schema(self.flatten(feed).schema).parquet(self.table).drop("day")


def grid_history(spark: SparkSession, root: str) -> FeedHistory:
    return FeedHistory(spark, root, grid_pull_rows, GRID_KEYS)


def weather_history(spark: SparkSession, root: str) -> FeedHistory:
    return FeedHistory(spark, root, weather_pull_rows, WEATHER_KEYS)


def weather_daily_from_history(history: DataFrame) -> DataFrame:
    # the clock text's date: observation_ts_utc holds the clock time read as UTC
    g = history.groupBy("state", F.to_date("observation_ts_utc").alias("weather_date")).agg(
        exact_sum("temperature_2m").alias("_t"), F.count("temperature_2m").alias("_tn"),
        exact_sum("precipitation_probability").alias("_p"), F.count("precipitation_probability").alias("_pn"),
    )
    return g.select(
        "state", "weather_date",
        mean_half_up("_t", "_tn", 2).alias("avg_temperature_2m"),
        mean_half_up("_p", "_pn", 2).alias("avg_precipitation_probability"),
    )


def grid_daily_from_history(history: DataFrame) -> DataFrame:
    g = history.groupBy("state", F.to_date("period_utc").alias("energy_date")).agg(
        exact_sum("value").alias("_v"), F.count("value").alias("_vn")
    )
    return g.select("state", "energy_date", mean_half_up("_v", "_vn", 2).alias("avg_grid_demand_mw"))


def state_daily_demand_history(sessions_fact, registry, weather_history, grid_history) -> DataFrame:
    """State-day demand with context from the merged full feed history."""
    return marts.state_daily_demand(
        sessions_fact, registry, weather_daily_from_history(weather_history), grid_daily_from_history(grid_history)
    )


