"""Declared schemas of the raw feeds and operational tables. Never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampType()

STATION_FEED = _s(
    ("snapshot_id", S), ("fetched_at", TS), ("id", L), ("station_name", S), ("city", S),
    ("state", S), ("access_code", S), ("ev_network", S), ("ev_connector_types", ArrayType(S)),
    ("latitude", D), ("longitude", D), ("ev_level2_evse_num", S), ("ev_dc_fast_num", S),
    ("ev_charging_units", S),
)

WEATHER_MEASURES = (
    "temperature_2m", "apparent_temperature", "precipitation_probability", "cloud_cover", "wind_speed_10m",
)

WEATHER_FEED = _s(
    ("snapshot_id", S), ("fetched_at", TS),
    ("meta", _s(("station_group", S), ("source", S))),
    ("latitude", D), ("longitude", D), ("timezone", S),
    ("hourly", _s(("time", ArrayType(S)), *[(m, ArrayType(D)) for m in WEATHER_MEASURES])),
)

GRID_FEED = _s(
    ("snapshot_id", S), ("fetched_at", TS), ("period", S), ("respondent", S), ("respondent_name", S),
    ("type", S), ("type_name", S), ("value", S), ("value_units", S),
)

SITE_PROFILES = _s(
    ("station_id", S), ("source_station_id", S), ("station_name", S), ("network", S), ("city", S),
    ("state", S), ("latitude", D), ("longitude", D), ("access_code", S), ("connector_types", S),
    ("port_count", L), ("site_power_kw", D), ("traffic_score", L), ("traffic_segment", S),
    ("station_age_years", L), ("parking_capacity_estimate", L),
)

DRIVERS = _s(
    ("user_id", S), ("home_state", S), ("driver_segment", S), ("charging_frequency", S),
    ("preferred_arrival_window", S), ("range_anxiety_score", L), ("price_sensitivity_score", L),
    ("reliability_sensitivity_score", L),
)

VEHICLES = _s(
    ("vehicle_id", S), ("user_id", S), ("make", S), ("model", S), ("connector_type", S),
    ("battery_kwh", D), ("efficiency_wh_per_mile", D), ("max_charge_power_kw", D), ("home_state", S),
)

CHARGE_SESSIONS = _s(
    ("session_id", S), ("station_id", S), ("source_station_id", S), ("user_id", S), ("vehicle_id", S),
    ("connector_type", S), ("port_number", L), ("session_start_utc", S), ("session_end_utc", S),
    ("session_duration_minutes", L), ("energy_kwh", D), ("queue_minutes", L), ("peak_period_flag", S),
    ("price_usd", D), ("start_soc_pct", L), ("end_soc_pct", L), ("weather_impact_label", S),
    ("driver_segment", S),
)

TELEMETRY_EVENTS = _s(
    ("telemetry_id", S), ("station_id", S), ("session_id", S), ("port_number", L), ("event_ts_utc", S),
    ("heartbeat_status", S), ("power_kw", D), ("voltage", D), ("current_amps", D),
    ("connector_temperature_c", D), ("packet_loss_pct", D),
)

QUEUE_EVENTS = _s(
    ("queue_event_id", S), ("station_id", S), ("session_id", S), ("event_ts_utc", S),
    ("queue_depth", L), ("estimated_wait_minutes", L), ("queue_reason", S),
)

FAILURE_EVENTS = _s(
    ("failure_event_id", S), ("station_id", S), ("source_station_id", S), ("session_id", S),
    ("port_number", L), ("opened_at_utc", S), ("resolved_at_utc", S), ("downtime_minutes", L),
    ("severity", S), ("failure_code", S), ("symptom_summary", S),
)

MAINTENANCE_TICKETS = _s(
    ("ticket_id", S), ("station_id", S), ("failure_event_id", S), ("ticket_type", S), ("priority", S),
    ("status", S), ("opened_at_utc", S), ("closed_at_utc", S), ("technician_name", S),
    ("resolution_code", S), ("summary", S),
)

MAINTENANCE_NOTES = _s(
    ("note_id", S), ("ticket_id", S), ("station_id", S), ("note_ts_utc", S), ("author_role", S),
    ("sop_reference", S), ("parts_used", S), ("note_text", S),
)

TABLES: dict[str, StructType] = {
    "station_feed": STATION_FEED,
    "weather_feed": WEATHER_FEED,
    "grid_feed": GRID_FEED,
    "site_profiles": SITE_PROFILES,
    "drivers": DRIVERS,
    "vehicles": VEHICLES,
    "charge_sessions": CHARGE_SESSIONS,
    "telemetry_events": TELEMETRY_EVENTS,
    "queue_events": QUEUE_EVENTS,
    "failure_events": FAILURE_EVENTS,
    "maintenance_tickets": MAINTENANCE_TICKETS,
    "maintenance_notes": MAINTENANCE_NOTES,
}

# The first column of each operational table is its key.
OPERATIONAL_KEYS: dict[str, str] = {
    "site_profiles": "station_id",
    "drivers": "user_id",
    "vehicles": "vehicle_id",
    "charge_sessions": "session_id",
    "telemetry_events": "telemetry_id",
    "queue_events": "queue_event_id",
    "failure_events": "failure_event_id",
    "maintenance_tickets": "ticket_id",
    "maintenance_notes": "note_id",
}
