"""Top-k per group, newest row per key, and min-max scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list, order: list[Column], k_cap: int, rank_name: str = "rank") -> DataFrame:
    """Numbers rows within each group by ``order`` and keeps the first ``k_cap``.

    ``k_cap`` is a literal, so Spark inserts a partial per-partition limit before
    the shuffle: a hot group ships at most k rows from each partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("long")).filter(F.col(rank_name) <= k_cap)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The whole row with the greatest non-null ``order`` per key (null fields kept)."""
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    picked = df.filter(F.col(order).isNotNull()).groupBy(key).agg(F.max_by(row, F.col(order)).alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def min_max_scale(df: DataFrame, columns: list[str], suffix: str = "_scaled") -> DataFrame:
    """(x - min) / (max - min) over the whole table; 0.5 when max = min or all null.

    The bounds are one global aggregate joined back as a one-row table.
    """
    bounds = df.agg(*[F.min(c).alias(f"_min_{c}") for c in columns], *[F.max(c).alias(f"_max_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(bounds))
    for c in columns:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        joined = joined.withColumn(
            f"{c}{suffix}",
            F.when(hi.isNull() | (hi == lo), F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo)),
        )
    return joined.drop(*[f"_min_{c}" for c in columns], *[f"_max_{c}" for c in columns])
