-- Per station over readings counted once per telemetry id: readings, degraded, packet loss, peak temperature, last event.
WITH t AS (SELECT DISTINCT * FROM telemetry_events),
g AS (
  SELECT station_id, count(DISTINCT telemetry_id) AS readings,
    count(*) FILTER (WHERE heartbeat_status = 'degraded') AS degraded_readings,
    sum(CAST(CAST(packet_loss_pct AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS pl, count(packet_loss_pct) AS pln,
    max(connector_temperature_c) AS max_connector_temperature_c,
    max(CASE WHEN regexp_matches(event_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(event_ts_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END) AS last_event_ts
  FROM t GROUP BY station_id
)
SELECT station_id, CAST(readings AS BIGINT) AS readings, CAST(degraded_readings AS BIGINT) AS degraded_readings,
  CASE WHEN pln > 0 THEN sign(pl) * ((2 * abs(pl) * 1000 + pln * 10000000000) // (2 * pln * 10000000000)) / 1000.0 END AS avg_packet_loss_pct,
  max_connector_temperature_c, last_event_ts
FROM g
