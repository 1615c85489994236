"""Model inputs: lagged training rows, holdout splits, usable features and fill values.

A lag is the previous row of the same entity by date (the previous present
date, not the previous calendar day), taken before any row is dropped. Dates
sort with nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions import draw_unit
from voltlake.operators.keys import exact_medians, exact_modes, with_ordinal

DEMAND_COLUMNS = [
    "state", "metric_date", "session_count", "total_energy_kwh", "total_revenue_usd", "avg_temperature_2m",
    "avg_precipitation_probability", "avg_grid_demand_mw", "lag_session_count", "lag_total_energy_kwh",
    "lag_avg_grid_demand_mw", "day_of_week", "is_weekend",
]

FAILURE_COLUMNS = [
    "station_id", "metric_date", "state", "traffic_segment", "port_count", "session_count", "total_energy_kwh",
    "avg_queue_minutes", "queue_event_count", "failure_event_count", "avg_temperature_2m",
    "avg_precipitation_probability", "avg_grid_demand_mw", "avg_packet_loss_pct", "failure_rate_per_100_sessions",
    "total_failures", "lag_session_count", "lag_total_energy_kwh", "lag_avg_queue_minutes", "lag_queue_event_count",
    "lag_avg_grid_demand_mw", "prior_failure_flag", "day_of_week", "is_weekend", "failure_target",
]

DEMAND_CANDIDATES = [
    "state", "day_of_week", "is_weekend", "lag_session_count", "lag_total_energy_kwh", "lag_avg_grid_demand_mw",
    "avg_temperature_2m", "avg_precipitation_probability",
]

FAILURE_CANDIDATES = [
    "state", "traffic_segment", "port_count", "day_of_week", "is_weekend", "lag_session_count",
    "lag_total_energy_kwh", "lag_avg_queue_minutes", "lag_queue_event_count", "lag_avg_grid_demand_mw",
    "avg_temperature_2m", "avg_precipitation_probability", "avg_packet_loss_pct", "failure_rate_per_100_sessions",
    "prior_failure_flag",
]

CATEGORICAL = ("state", "traffic_segment")


def with_calendar(df: DataFrame) -> DataFrame:
    dow = F.weekday("metric_date").cast("long")
    return df.withColumn("day_of_week", dow).withColumn(
        "is_weekend", F.when(dow.isin(5, 6), F.lit(1)).when(dow.isNotNull(), F.lit(0)).cast("long")
    )


def demand_features(state_daily: DataFrame) -> DataFrame:
    """State-day rows with previous-row lags; only rows whose three lags exist."""
    w = Window.partitionBy("state").orderBy(F.col("metric_date").asc_nulls_last())
    df = state_daily.filter(F.col("state").isNotNull())
    df = (
        df.withColumn("lag_session_count", F.lag("session_count").over(w))
        .withColumn("lag_total_energy_kwh", F.lag("total_energy_kwh").over(w))
        .withColumn("lag_avg_grid_demand_mw", F.lag("avg_grid_demand_mw").over(w))
    )
    df = with_calendar(df).dropna(subset=["lag_session_count", "lag_total_energy_kwh", "lag_avg_grid_demand_mw"])
    return df.select(*DEMAND_COLUMNS)


def failure_features(station_day: DataFrame, health: DataFrame) -> DataFrame:
    """Station-day rows with health, five lags, prior-failure flag, calendar and label.

    The health values cover all history, holdout days included, so holdout
    metrics of a model that uses them are optimistic.
    """
    h = health.select("station_id", "avg_packet_loss_pct", "failure_rate_per_100_sessions", "total_failures")
    df = station_day.join(h, "station_id", "left")
    w = Window.partitionBy("station_id").orderBy(F.col("metric_date").asc_nulls_last())
    lags = {
        "lag_session_count": "session_count",
        "lag_total_energy_kwh": "total_energy_kwh",
        "lag_avg_queue_minutes": "avg_queue_minutes",
        "lag_queue_event_count": "queue_event_count",
        "lag_avg_grid_demand_mw": "avg_grid_demand_mw",
    }
    for out, src in lags.items():
        df = df.withColumn(out, F.lag(src).over(w))
    prev_fail = F.lag("failure_event_count").over(w)
    df = df.withColumn("prior_failure_flag", F.when(prev_fail > 0, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    df = df.withColumn(
        "failure_target", F.when(F.col("failure_event_count") > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    )
    df = with_calendar(df).dropna(subset=list(lags))
    return df.select(*FAILURE_COLUMNS)


class EmptyTrainingError(RuntimeError):
    """A holdout left no training rows."""


def holdout_cutoff(df: DataFrame, date_col: str, days: int):
    """The least of the ``days`` greatest distinct dates, and whether older dates exist."""
    if days < 1:
        raise ValueError("holdout must cover at least one date")
    top = [r[0] for r in df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
           .orderBy(F.col(date_col).desc()).limit(days + 1).collect()]
    if not top:
        return None, False
    has_train = len(top) > days
    return top[min(days, len(top)) - 1], has_train


def time_holdout_split(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Adds ``split``: 'test' for the last ``days`` distinct dates present, else 'train'."""
    cutoff, _ = holdout_cutoff(df, date_col, days)
    if cutoff is None:
        return df.withColumn("split", F.lit("test"))
    return df.withColumn("split", F.when(F.col(date_col) >= F.lit(cutoff), F.lit("test")).otherwise(F.lit("train")))


def require_training_rows(split_df: DataFrame) -> None:
    if split_df.filter(F.col("split") == "train").limit(1).count() == 0:
        raise EmptyTrainingError("holdout covers every date; nothing to train on")


def class_aware_split(
    df: DataFrame, date_col: str, label: str, days: int, keys: list[str], seed: int = 42, train_share: float = 0.8
) -> DataFrame:
    """Time holdout when it holds both classes in test and a positive in train.

    Otherwise (``fallback`` true) a seeded, unstratified split puts
    floor(train_share * n) rows in train: rows are ranked by a hash of their
    key with a distributed sort, never gathered in one task.
    """
    timed = time_holdout_split(df, date_col, days)
    g = timed.agg(
        F.count_distinct(F.when(F.col("split") == "test", F.col(label))).alias("test_classes"),
        F.count_if((F.col("split") == "train") & (F.col(label) == 1)).alias("train_pos"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if g["test_classes"] == 2 and g["train_pos"] >= 1:
        return timed.withColumn("fallback", F.lit(False))
    n = int(g["n"])
    n_train = int(n * train_share)
    ranked = with_ordinal(df.withColumn("_h", draw_unit(seed, "holdout", keys)), ["_h", *keys], "_ord")
    return ranked.drop("_h").withColumn(
        "split", F.when(F.col("_ord") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_ord").withColumn("fallback", F.lit(True))


def usable_features(train: DataFrame, candidates: list[str], categorical=CATEGORICAL) -> DataFrame:
    """(feature, position, usable, kind): candidates with a non-null training value."""
    present = [c for c in candidates if c in train.columns]
    counts = train.agg(*[F.count(c).alias(c) for c in present]).first() if present else {}
    rows = [
        (c, i + 1, bool(c in present and counts[c] > 0), "categorical" if c in categorical else "numeric")
        for i, c in enumerate(candidates)
    ]
    return train.sparkSession.createDataFrame(rows, "feature string, position long, usable boolean, kind string")


def imputation_values(train: DataFrame, usable: list[str], categorical=CATEGORICAL) -> DataFrame:
    """(feature, kind, fill_value): training mode for categories, exact median for numbers."""
    cats = [c for c in usable if c in categorical]
    nums = [c for c in usable if c not in categorical]
    modes = exact_modes(train, cats).select(
        "feature", F.lit("categorical").alias("kind"), F.col("mode").alias("fill_value")
    )
    medians = exact_medians(train, nums).select(
        "feature", F.lit("numeric").alias("kind"), F.col("median").cast("string").alias("fill_value")
    )
    return modes.unionByName(medians)
