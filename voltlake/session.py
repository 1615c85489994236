"""Session helpers: UTC time zone and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All instants are read and written as UTC; dates are text prefixes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Bytes that rows take in memory for each byte of their compressed files, about.
UNPACKED = 20
_SCAN_FACTOR = "spark.sql.sources.fileCompressionFactor"


def weigh_scans(spark: SparkSession) -> None:
    """Lets Spark judge tables by their rows, not by their compressed files, before it broadcasts them.

    A few MB of files may hold all stations or drivers of a large network, and the
    driver unpacks every table that it broadcasts. A factor that the session already has stays.
    """
    if float(spark.conf.get(_SCAN_FACTOR)) == 1:
        spark.conf.set(_SCAN_FACTOR, str(UNPACKED))


def local_session(master: str = "local[*]", partitions: int = 8) -> SparkSession:
    """A session for local runs and tests, with adaptive execution on."""
    spark = (
        SparkSession.builder.master(master)
        .appName("voltlake")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read from the
    session. Only a local-mode session without the setting (local runs and
    tests) gets a fresh local folder; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        conf = tempfile.mkdtemp(prefix="voltlake-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path below the shared folder for one run's output."""
    base = shared_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
