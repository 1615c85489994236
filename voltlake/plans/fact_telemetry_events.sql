-- Readings once each, typed, without port.
SELECT telemetry_id, station_id, session_id, CASE WHEN regexp_matches(event_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(event_ts_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS event_ts_utc,
  heartbeat_status, power_kw, voltage, current_amps, connector_temperature_c, packet_loss_pct
FROM (SELECT DISTINCT * FROM telemetry_events)
