"""Feed ingestion: pick the newest snapshot and flatten it into stage rows.

The newest snapshot id is a single scalar, resolved first so that the filter
reaches the Parquet scan as a pushed predicate (and prunes partitions when
feeds are landed by snapshot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions import loose_count
from voltlake.sources.schemas import WEATHER_MEASURES

# Balancing areas that serve station states; any other respondent maps to 'NA'.
GRID_STATE_MAP = {"ERCO": "TX", "CISO": "CA"}

_NUMBER_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


class NoSnapshotError(RuntimeError):
    """Raised when a feed holds no snapshot at all."""


def latest_snapshot_id(feed: DataFrame) -> str:
    """Greatest snapshot id present (text order); error when there is none."""
    row = feed.agg(F.max("snapshot_id").alias("m")).first()
    if row is None or row["m"] is None:
        raise NoSnapshotError("feed holds no snapshot")
    return row["m"]


def latest_snapshot(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("snapshot_id") == F.lit(latest_snapshot_id(feed)))


def lenient_number(c) -> Column:
    """Decimal text as a double; null, empty and unparsable text give null."""
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t.rlike(_NUMBER_RE), F.trim(t).try_cast("double"))


def grid_state(c, state_map: dict[str, str] | None = None) -> Column:
    """State of a balancing area, matched exactly; anything else is 'NA'."""
    r = F.col(c) if isinstance(c, str) else c
    expr = F.lit("NA")
    for area, state in (GRID_STATE_MAP if state_map is None else state_map).items():
        expr = F.when(r == F.lit(area), F.lit(state)).otherwise(expr)
    return expr


def flatten_stations(snapshot: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed stage row per station element; repeats are kept."""
    conns = F.col("ev_connector_types")
    return snapshot.select(
        *keep,
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("source_station_id"),
        "station_name", "city", "state", "access_code", "ev_network",
        F.when(conns.isNull(), F.lit("")).otherwise(F.array_join(conns, "|")).alias("ev_connector_types"),
        "latitude", "longitude",
        loose_count("ev_level2_evse_num").alias("ev_level2_evse_num"),
        loose_count("ev_dc_fast_num").alias("ev_dc_fast_num"),
        loose_count("ev_charging_units").alias("ev_charging_units"),
    )


def ingest_station_feed(feed: DataFrame) -> DataFrame:
    """Stage rows of the newest station-directory snapshot."""
    return flatten_stations(latest_snapshot(feed))


def flatten_weather(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and forecast hour; measures taken by position.

    A short, absent or null-holding measure array gives null at that hour.
    The state is the upper-cased text after the last '_' of the group name.
    """
    group = F.coalesce(F.col("meta.station_group"), F.lit("unknown"))
    exploded = records.select(
        *keep,
        group.alias("station_group"),
        F.col("hourly").alias("_h"),
        F.posexplode("hourly.time").alias("_pos", "observation_ts_utc"),
    )
    return exploded.select(
        *keep,
        "station_group",
        F.upper(F.substring_index("station_group", "_", -1)).alias("state"),
        "observation_ts_utc",
        *[F.get(F.col(f"_h.{m}"), F.col("_pos")).alias(m) for m in WEATHER_MEASURES],
    )


def ingest_weather_feed(feed: DataFrame) -> DataFrame:
    """Hourly stage rows of the newest weather snapshot."""
    return flatten_weather(latest_snapshot(feed))


def flatten_grid(rows: DataFrame, keep: tuple[str, ...] = (), state_map: dict[str, str] | None = None) -> DataFrame:
    """One stage row per grid element: area, state, period text, lenient value, type."""
    return rows.select(
        *keep,
        "respondent",
        grid_state("respondent", state_map).alias("state"),
        F.col("period").alias("period_utc"),
        lenient_number("value").alias("value"),
        F.col("type").alias("value_type"),
    )


def ingest_grid_feed(feed: DataFrame) -> DataFrame:
    """Hourly stage rows of the newest grid snapshot; every value type kept."""
    return flatten_grid(latest_snapshot(feed))
