"""Star schema: cleaned stage tables, three dimensions and eight facts.

Facts keep every row they are given (orphans and bad values included); data
quality is reported separately. Dates are text prefixes, instants are parsed
as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions import date_prefix, hour_text_to_ts, parse_instant
from voltlake.operators.dedupe import distinct_rows, quarantined_rows, split_consistent
from voltlake.operators.keys import require_unique, with_dense_key

# ---------------------------------------------------------------- sessions


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id whose deliveries are all identical.

    Verbatim re-deliveries collapse; a session_id re-sent with different values
    is left out entirely (see :func:`session_quarantine`).
    """
    return split_consistent(sessions, "session_id")[0]


def session_measures(sessions: DataFrame) -> DataFrame:
    """Clean sessions with only what marts sum up, so that the rest isn't sent to find copies."""
    measures = ["session_duration_minutes", "energy_kwh", "queue_minutes", "price_usd"]
    carried = [F.col("station_id"), date_prefix("session_start_utc").alias("session_date"), *map(F.col, measures)]
    return split_consistent(sessions, "session_id", carried)[0]


def session_quarantine(sessions: DataFrame) -> DataFrame:
    """Every delivery of session ids whose deliveries disagree."""
    return quarantined_rows(sessions, "session_id")


def fact_charging_sessions(clean: DataFrame) -> DataFrame:
    """Typed session fact, dated by the start text, with a 0/1 peak flag."""
    return clean.select(
        "session_id", "station_id", "user_id", "vehicle_id",
        date_prefix("session_start_utc").alias("session_date"),
        parse_instant("session_start_utc").alias("session_start_utc"),
        parse_instant("session_end_utc").alias("session_end_utc"),
        "session_duration_minutes", "energy_kwh", "queue_minutes",
        F.when(F.col("peak_period_flag") == F.lit("true"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("peak_period_flag"),
        "price_usd", "start_soc_pct", "end_soc_pct", "weather_impact_label",
    )


# ------------------------------------------------------------- other facts


def fact_telemetry_events(telemetry: DataFrame) -> DataFrame:
    """Readings once each (verbatim repeats collapse), typed, without port."""
    return distinct_rows(telemetry).select(
        "telemetry_id", "station_id", "session_id",
        parse_instant("event_ts_utc").alias("event_ts_utc"),
        "heartbeat_status", "power_kw", "voltage", "current_amps", "connector_temperature_c", "packet_loss_pct",
    )


def telemetry_packet_loss(telemetry: DataFrame) -> DataFrame:
    """(telemetry_id, station_id, packet_loss_pct) once per reading.

    Repeated telemetry rows are verbatim copies, so deduplicating these three
    columns keeps exactly the readings of the full fact while shuffling a
    fraction of its bytes.
    """
    return distinct_rows(telemetry.select("telemetry_id", "station_id", "packet_loss_pct"))


def fact_queue_events(queue: DataFrame) -> DataFrame:
    return queue.select(
        "queue_event_id", "station_id", "session_id",
        date_prefix("event_ts_utc").alias("queue_date"),
        parse_instant("event_ts_utc").alias("event_ts_utc"),
        "queue_depth", "estimated_wait_minutes", "queue_reason",
    )


def _empty_to_null(c: str):
    return F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c))


def fact_failure_events(failures: DataFrame) -> DataFrame:
    return failures.select(
        "failure_event_id", "station_id",
        _empty_to_null("session_id").alias("session_id"),
        date_prefix("opened_at_utc").alias("failure_date"),
        parse_instant("opened_at_utc").alias("opened_at_utc"),
        parse_instant("resolved_at_utc").alias("resolved_at_utc"),
        "downtime_minutes", "severity", "failure_code", "symptom_summary",
    )


def fact_maintenance_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "ticket_id", "station_id",
        _empty_to_null("failure_event_id").alias("failure_event_id"),
        "ticket_type", "priority", "status",
        parse_instant("opened_at_utc").alias("opened_at_utc"),
        parse_instant("closed_at_utc").alias("closed_at_utc"),
        "technician_name", "resolution_code", "summary",
    )


def fact_maintenance_notes(notes: DataFrame) -> DataFrame:
    """Notes once each; the text is kept byte for byte."""
    return distinct_rows(notes).select(
        "note_id", "ticket_id", "station_id",
        date_prefix("note_ts_utc").alias("note_date"),
        parse_instant("note_ts_utc").alias("note_ts_utc"),
        "author_role", "sop_reference", "parts_used", "note_text",
    )


def fact_weather_hourly(stage_weather: DataFrame) -> DataFrame:
    """Hourly weather rows with a generated row id; clock time read as UTC."""
    return stage_weather.select(
        F.monotonically_increasing_id().alias("weather_row_id"),
        "station_group", "state",
        date_prefix("observation_ts_utc").alias("weather_date"),
        parse_instant("observation_ts_utc").alias("observation_ts_utc"),
        "temperature_2m", "apparent_temperature", "precipitation_probability", "cloud_cover", "wind_speed_10m",
    )


def fact_energy_hourly(stage_grid: DataFrame) -> DataFrame:
    """Hourly grid rows with a generated row id; the period hour as a UTC instant."""
    return stage_grid.select(
        F.monotonically_increasing_id().alias("energy_row_id"),
        "respondent", "state",
        date_prefix("period_utc").alias("energy_date"),
        hour_text_to_ts("period_utc").alias("period_utc"),
        "value", "value_type",
    )


# -------------------------------------------------------------- dimensions

_FALLBACK = [
    ("station_name", "station_name"),
    ("network", "ev_network"),
    ("city", "city"),
    ("state", "state"),
    ("access_code", "access_code"),
]


def station_registry(sites: DataFrame, stage_stations: DataFrame) -> DataFrame:
    """Operated sites enriched with the newest directory snapshot (no surrogate key).

    The snapshot is reduced to one row per source id first, so each site keeps
    exactly one row. Name, network, city, state and access code fall back to
    the directory value when the site value is null.
    """
    feed_cols = [f for _, f in _FALLBACK]
    feed = stage_stations.groupBy("source_station_id").agg(
        F.min(F.struct(*[F.col(c) for c in feed_cols])).alias("_f")
    )
    joined = sites.join(feed, sites["source_station_id"] == feed["source_station_id"], "left")
    return joined.select(
        sites["station_id"], sites["source_station_id"],
        *[F.coalesce(sites[s], F.col(f"_f.{f}")).alias(s) for s, f in _FALLBACK],
        sites["connector_types"], sites["port_count"], sites["site_power_kw"], sites["traffic_segment"],
        sites["traffic_score"], sites["station_age_years"],
    )


DIM_STATION_COLUMNS = [
    "station_id", "source_station_id", "station_name", "network", "city", "state", "access_code",
    "connector_types", "port_count", "site_power_kw", "traffic_segment", "traffic_score", "station_age_years",
]


def dim_station(registry: DataFrame, check: bool = True) -> DataFrame:
    """Station dimension with ``station_key`` dense by station_id byte order."""
    if check:
        require_unique(registry, "station_id", "dim_station")
    return with_dense_key(registry.select(*DIM_STATION_COLUMNS), "station_id", "station_key")


def dim_user(drivers: DataFrame, check: bool = True) -> DataFrame:
    if check:
        require_unique(drivers, "user_id", "dim_user")
    return with_dense_key(drivers, "user_id", "user_key")


def dim_vehicle(vehicles: DataFrame, check: bool = True) -> DataFrame:
    if check:
        require_unique(vehicles, "vehicle_id", "dim_vehicle")
    return with_dense_key(vehicles, "vehicle_id", "vehicle_key")
