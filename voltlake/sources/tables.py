"""Reading the raw tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltlake.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from ``root``, read as Parquet with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, root).charge_sessions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)


def load_stage_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An operational CSV file (with header) as its typed stage table.

    Columns are matched by name, not position; every cell is read as text and
    cast leniently (a bad number becomes null). Quoted cells may span lines.
    A header-only or empty file gives an empty table with the full schema.
    """
    from pyspark.sql import functions as F

    schema = TABLES[name]
    raw = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("inferSchema", False).csv(path)
    )
    present = set(raw.columns)
    cols = [
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)
