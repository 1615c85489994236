-- Readings of the failing port in the seven days before each failure.
WITH t AS (SELECT DISTINCT telemetry_id, station_id, port_number, heartbeat_status, connector_temperature_c, packet_loss_pct,
  CASE WHEN regexp_matches(event_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(event_ts_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS ts FROM telemetry_events),
f AS (SELECT *, CASE WHEN regexp_matches(opened_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(opened_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS opened FROM failure_events)
SELECT failure_event_id, f.station_id, f.port_number, failure_code, count(telemetry_id) AS readings,
  count(*) FILTER (heartbeat_status = 'degraded') AS degraded_readings, max(connector_temperature_c) AS max_connector_temperature_c,
  avg(packet_loss_pct) AS avg_packet_loss_pct, max(ts) AS last_reading_ts_utc
FROM f LEFT JOIN t ON f.station_id = t.station_id AND f.port_number = t.port_number AND ts >= opened - INTERVAL 7 DAY AND ts < opened
GROUP BY ALL
