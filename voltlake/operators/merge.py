"""Newest-wins merges of keyed rows (an upsert without a table format)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_wins(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the whole row of the greatest ``version``.

    Merging history with a new batch is ``newest_wins(history.unionByName(batch))``;
    merging the same batch twice changes nothing.
    """
    cols = [c for c in df.columns if c not in keys]
    rest = [c for c in cols if c != version]
    # greatest version first; ties (a version holding a key twice) go to the greatest row, nulls lowest
    row = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max(row).alias("_r"))
    return picked.select(*keys, *[F.col("_r._v" if c == version else f"_r.{c}").alias(c) for c in cols])
