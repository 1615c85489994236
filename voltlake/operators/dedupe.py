"""Exact deduplication of re-delivered rows.

A key whose deliveries are all identical collapses to one row; a key whose
deliveries disagree is set aside whole. Both come from one shuffle on the key
that carries each row once, beside the least and greatest 128-bit hash of the
key's rows; these are equal when all rows are the same (nulls compare equal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task compares with each other, on average.
TASK_ROWS = 250_000


def tasks_for(df: DataFrame) -> int:
    """Tasks for work that holds its rows in memory: more for a larger table, so that none of them needs more."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS)


def row_hash(columns: list[str]) -> Column:
    """128 bits that tell rows apart; null cells count, wherever they are."""
    cells = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(F.lit(1), *cells).alias("a"), F.xxhash64(F.lit(2), *cells).alias("b"))


def split_consistent(df: DataFrame, key: str, carried: list[Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean, conflicting_keys): one row per consistent key, and the keys that disagree.

    Clean rows are whole, or hold the key and the ``carried`` columns if given. Deliveries
    have to agree in every column either way.
    """
    cols = df.columns
    row = F.struct(*([F.col(c) for c in cols] if carried is None else carried))
    digest = row_hash(cols)
    grouped = df.groupBy(key).agg(F.any_value(row).alias("_row"), F.min(digest).alias("_lo"), F.max(digest).alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    clean = grouped.filter(same).select(*([] if carried is None else [key]), "_row.*")
    conflicts = grouped.filter(~same).select(key)
    return clean, conflicts


def consistent_rows(df: DataFrame, key: str) -> DataFrame:
    return split_consistent(df, key)[0]


def quarantined_rows(df: DataFrame, key: str) -> DataFrame:
    """Every delivered row of keys whose deliveries disagree (null keys match each other)."""
    _, conflicts = split_consistent(df, key)
    return df.join(conflicts, df[key].eqNullSafe(conflicts[key]), "left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column count once.

    Few rows repeat, so equal ones are sent to one task first: looking for them before
    that would hold, and spill, nearly every row of a file.
    """
    return df.repartition(tasks_for(df), *df.columns).dropDuplicates()
