"""Keys: uniqueness checks, surplus counts and dense surrogate keys.

Dense numbering never funnels the table through one task. Rows are range
partitioned and sorted by the order columns, the sorted table is checkpointed
so its partitions stay fixed, and each row's number is its position inside its
partition plus the sizes of all earlier partitions (a table with one row per
partition).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import shared_dir


class DuplicateKeyError(RuntimeError):
    """A dimension or fact key repeats."""


def surplus_keys(df: DataFrame, *key: str) -> int:
    """Rows whose key columns are all filled, minus distinct such keys."""
    filled = df.dropna(subset=list(key))
    row = filled.agg((F.count("*") - F.count_distinct(*key)).alias("s")).first()
    return int(row["s"] or 0)


def require_unique(df: DataFrame, key: str | tuple[str, ...], table: str = "") -> None:
    columns = (key,) if isinstance(key, str) else key
    s = surplus_keys(df, *columns)
    if s:
        raise DuplicateKeyError(f"{table or 'table'}: {s} surplus rows on key {', '.join(columns)}")


def with_ordinal(df: DataFrame, order: list, name: str = "ordinal") -> DataFrame:
    """Adds 1-based global position by ``order`` (ascending, nulls first).

    The order should be total (end with a unique key); ties get distinct
    positions in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    fixed = ranged.checkpoint(eager=True)
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    # one row per partition: a bounded table
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_m0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long")
    )
    return out.drop("_pid", "_mid", "_m0", "_off")


def with_dense_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Dense 1-based surrogate key by the byte order of a unique natural key."""
    keyed = with_ordinal(df, [key], name)
    return keyed.select(name, *df.columns)



def with_running_sum(df: DataFrame, order: list, value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows strictly before each row in ``order``.

    Same scheme as :func:`with_ordinal`: a running sum inside each range
    partition plus the totals of the earlier partitions.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fixed = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_in", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = fixed.withColumn("_pid", F.spark_partition_id()).groupBy("_pid").agg(F.sum(value).alias("_t"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(w), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_in"))
    return out.drop("_pid", "_mid", "_in", "_off")


#: Share of a column's values on either side of the middle that are ranked one by one; sketches are ten times as precise.
MIDDLE, SKETCH = 0.01, 1000


def exact_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, median) of each column's non-null values, exactly.

    The middle value, or the mean of the two middle values for an even count.
    Sketches give a narrow range around each middle. Values outside it are only counted,
    so a small part of them is sorted, and equal ones travel as one row.
    """
    none = df.sparkSession.createDataFrame([], "feature string, median double")
    if not columns:
        return none
    values = df.select(*[F.col(c).cast("double").alias(f"v{k}") for k, c in enumerate(columns)])
    size = lambda v: F.when(F.isnan(v), F.lit(math.inf)).otherwise(F.col(v))  # NaN comes last in a sort
    around = F.array(F.lit(0.5 - MIDDLE), F.lit(0.5 + MIDDLE))
    ranges = values.agg(*[F.percentile_approx(size(v), around, SKETCH).alias(v) for v in values.columns]).first()
    sorted_in = []
    for c, v in zip(columns, values.columns):
        if ranges[v]:
            low, high = map(F.lit, ranges[v])
            side = F.when(size(v) < low, -1).when(size(v) > high, 1).otherwise(0)
            sorted_in.append(F.when(F.col(v).isNotNull(), F.struct(F.lit(c).alias("feature"), side.alias("side"), F.when(side == 0, F.col(v)).alias("value"))))
    if not sorted_in:
        return none
    counts = values.select(F.explode(F.array(*sorted_in)).alias("kv")).where("kv IS NOT NULL").groupBy("kv.feature", "kv.side", "kv.value").agg(F.count(F.lit(1)).alias("_n"))
    ranked = with_running_sum(counts, ["feature", "side", "value"], "_n", "_below")
    middles = ranked.groupBy("feature").agg(F.min("_below").alias("_first"), F.sum("_n").alias("_all")).select(
        "feature",
        (F.col("_first") + F.floor((F.col("_all") - 1) / 2)).alias("_lo"),
        (F.col("_first") + F.floor(F.col("_all") / 2)).alias("_hi"),
    )
    picked = ranked.join(F.broadcast(middles), "feature").where("_below <= _hi AND _below + _n > _lo")
    return picked.groupBy("feature").agg(F.avg("value").alias("median"))


def exact_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, mode): most frequent non-null value, the lowest in byte order on a tie."""
    if not columns:
        return df.sparkSession.createDataFrame([], "feature string, mode string")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    counts = (
        df.select(pairs.alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
        .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    )
    # count descending, then value ascending: the least (-count, value)
    picked = counts.groupBy("feature").agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("value").alias("v"))).alias("_b"))
    return picked.select("feature", F.col("_b.v").alias("mode"))
