"""Publishing tables: Parquet layers, CSV exports and complete-marked runs.

A warehouse build writes into a new run folder and marks it complete last,
so a failed build never replaces a good one. Readers take the newest
complete run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_RUN_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def files_state(spark: SparkSession, root: str) -> str:
    """A digest of every file below a folder: path, size and time of change."""
    p, fs = _fs(spark, root)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


#: CSV text keeps its blanks, quotes and line breaks when written and read with these.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def publish_table(df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Replaces ``root/layer/name`` in full with ``df``; with partitions, rows gather by partition so that each has few files."""
    path = os.path.join(root, layer, name)
    if partition_by:
        df = df.hint("rebalance", *partition_by)  # splits a large partition over several tasks
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.options(**CSV)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def export_csv(df: DataFrame, root: str, name: str, single_file: bool = False) -> str:
    """CSV with a header. Single-file output funnels through one task and is opt-in."""
    out = df.coalesce(1) if single_file else df
    path = os.path.join(root, name)
    out.write.mode("overwrite").options(**CSV).csv(path)
    return path


def read_table(spark: SparkSession, roots: list[str], layer: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Reads a published table from the first root that has it."""
    for root in roots:
        path = os.path.join(root, layer, name)
        if path_exists(spark, path):
            r = spark.read.format(fmt)
            if schema is not None:
                r = r.schema(schema)
            if fmt == "csv":
                # an empty field is null, a quoted empty one is empty text
                r = r.options(**CSV, multiLine=True, nullValue="\0")
            return r.load(path)
    raise FileNotFoundError(f"{layer}/{name} not found under {roots}")


def new_run_dir(base: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return os.path.join(base, f"run-{stamp}")


def mark_complete(spark: SparkSession, run_dir: str) -> None:
    p, fs = _fs(spark, os.path.join(run_dir, COMPLETE_MARKER))
    fs.create(p, True).close()


def run_dirs(spark: SparkSession, base: str) -> list[str]:
    """The run folders below ``base``, oldest first."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    return [os.path.join(base, name) for name in sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())]


def latest_complete_run(spark: SparkSession, base: str) -> str | None:
    complete = (run for run in reversed(run_dirs(spark, base)) if path_exists(spark, os.path.join(run, COMPLETE_MARKER)))
    return next(complete, None)
