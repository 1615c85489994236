"""Data-quality checks over the cleaned warehouse.

Seven named checks, each a one-row count; the report only informs, a FAIL
does not stop later steps. Checks on the same table share one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from voltlake.functions import parse_instant


def _row(name: str, level: str, failed, detail: str) -> list:
    return [F.lit(name).alias("check_name"), F.lit(level).alias("check_level"), failed.cast("long").alias("failed_rows"), F.lit(detail).alias("detail")]


def check_nonempty(df: DataFrame, name: str, level: str) -> DataFrame:
    """failed_rows is 1 for an empty table, else 0 (reads at most one row)."""
    return df.limit(1).agg(F.count(F.lit(1)).alias("_c")).select(*_row(name, level, 1 - F.col("_c"), "table must hold rows"))


def check_orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Child rows whose key is null or matches no parent key."""
    p = parent.select(F.col(parent_key).alias("_pk")).distinct()
    orphans = child.join(p, child[key] == p["_pk"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("_c")).select(*_row(name, "warehouse", F.col("_c"), f"{key} null or unknown"))


def check_time_order(df: DataFrame, start: str, end: str, name: str = "invalid_session_timestamps") -> DataFrame:
    """Rows whose end instant is at or before the start instant; null or bad times pass."""
    g = df.agg(F.count_if(parse_instant(end) <= parse_instant(start)).alias("_c"))
    return g.select(*_row(name, "warehouse", F.col("_c"), "end at or before start"))


def check_non_negative(df: DataFrame, column: str, name: str = "negative_energy_sessions") -> DataFrame:
    """Rows with a value below zero; zero and null pass."""
    g = df.agg(F.count_if(F.col(column) < 0).alias("_c"))
    return g.select(*_row(name, "warehouse", F.col("_c"), f"{column} below zero"))


def _instant(df: DataFrame, name: str) -> Column:
    """The column as an instant, parsed if it is text."""
    return F.col(name) if isinstance(df.schema[name].dataType, TimestampType) else parse_instant(name)


def session_value_checks(sessions: DataFrame) -> list[DataFrame]:
    """Bad time order and negative energy, from one scan of the sessions."""
    start, end = _instant(sessions, "session_start_utc"), _instant(sessions, "session_end_utc")
    g = sessions.agg(
        F.count_if(end <= start).alias("_bad_time"),
        F.count_if(F.col("energy_kwh") < 0).alias("_neg"),
    )
    return [
        g.select(*_row("invalid_session_timestamps", "warehouse", F.col("_bad_time"), "end at or before start")),
        g.select(*_row("negative_energy_sessions", "warehouse", F.col("_neg"), "energy below zero")),
    ]


def quality_report(
    sites: DataFrame, clean_sessions: DataFrame, vehicles: DataFrame, tickets: DataFrame, notes: DataFrame,
    station_daily: DataFrame,
) -> DataFrame:
    """The seven checks as (check_name, check_level, status, failed_rows, detail).

    ``clean_sessions`` may be the cleaned deliveries or the session fact made of them.
    """
    parts = [
        check_nonempty(sites, "dim_station_nonzero", "warehouse"),
        check_nonempty(station_daily, "gold_station_daily_metrics_nonzero", "gold"),
        check_orphans(clean_sessions, "station_id", sites, "station_id", "orphan_sessions_station"),
        check_orphans(clean_sessions, "vehicle_id", vehicles, "vehicle_id", "orphan_sessions_vehicle"),
        check_orphans(notes, "ticket_id", tickets, "ticket_id", "orphan_maintenance_notes"),
        *session_value_checks(clean_sessions),
    ]
    u = reduce(DataFrame.unionByName, parts)
    return u.select(
        "check_name", "check_level",
        F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "failed_rows", "detail",
    )
