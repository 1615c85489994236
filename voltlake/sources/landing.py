"""Landing raw feed pulls per source and snapshot.

Each pull is stored under ``root/source=<name>/snapshot_id=<id>`` with its
origin tagged. Writes replace only the snapshots being landed (dynamic
partition overwrite), so earlier snapshots stay untouched and re-landing a
snapshot is idempotent. Readers resolve the newest snapshot first and read
only that partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SOURCES = {"station_feed": "stations", "weather_feed": "weather", "grid_feed": "grid"}


def land_snapshots(feed: DataFrame, root: str, source: str) -> str:
    """Writes every snapshot in ``feed`` under its source and snapshot id."""
    path = os.path.join(root, f"source={source}")
    tagged = feed.withColumn("landed_source", F.lit(source))
    tagged.hint("rebalance", "snapshot_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(path)
    return path


def read_landed(spark: SparkSession, root: str, source: str, schema=None) -> DataFrame:
    path = os.path.join(root, f"source={source}")
    r = spark.read
    return r.parquet(path) if schema is None else r.schema(schema).parquet(path)


def landed_summary(spark: SparkSession, root: str, sources: list[str]) -> DataFrame:
    """(source, snapshot_id, row_count, first_fetched_at) read back from the landing root."""
    parts = [
        read_landed(spark, root, s).groupBy(F.lit(s).alias("source"), F.col("snapshot_id").cast("string").alias("snapshot_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"), F.min("fetched_at").alias("first_fetched_at"))
        for s in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_snapshot_ids(spark: SparkSession, root: str, source: str) -> list[str]:
    """Snapshot ids landed for a source (folder names; a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"source={source}"))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n.split("=", 1)[1] for n in names if n.startswith("snapshot_id="))


def read_latest_landed(spark: SparkSession, root: str, source: str, schema) -> DataFrame:
    """Only the landed snapshot whose id sorts last; an error when none exists."""
    ids = landed_snapshot_ids(spark, root, source)
    if not ids:
        raise FileNotFoundError(f"no landed snapshot for {source} under {root}")
    path = os.path.join(root, f"source={source}", f"snapshot_id={ids[-1]}")
    body = [f for f in schema.fields if f.name != "snapshot_id"]
    from pyspark.sql.types import StringType, StructField, StructType

    df = spark.read.schema(StructType(body + [StructField("landed_source", StringType())])).parquet(path)
    return df.withColumn("snapshot_id", F.lit(ids[-1])).select(*[f.name for f in schema.fields])
