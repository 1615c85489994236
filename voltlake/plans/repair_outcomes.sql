-- Repeated faults and packet loss in the seven days after each repair.
WITH t AS (SELECT DISTINCT telemetry_id, station_id, port_number, packet_loss_pct,
  CASE WHEN regexp_matches(event_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(event_ts_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS ts FROM telemetry_events),
f AS (SELECT *,
  CASE WHEN regexp_matches(opened_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(opened_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS opened,
  CASE WHEN regexp_matches(resolved_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(resolved_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS resolved FROM failure_events),
k AS (SELECT *,
  CASE WHEN regexp_matches(closed_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(closed_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS closed FROM maintenance_tickets),
loss AS (SELECT failure_event_id, avg(packet_loss_pct) AS mean, sum(CAST(packet_loss_pct AS DECIMAL(28, 10))) > 2 * count(packet_loss_pct) AS high
  FROM f JOIN t ON f.station_id = t.station_id AND f.port_number = t.port_number AND ts >= resolved AND ts < resolved + INTERVAL 168 HOUR GROUP BY ALL)
SELECT failure_event_id, station_id, port_number, failure_code,
  (SELECT resolution_code FROM k WHERE k.failure_event_id = f.failure_event_id AND closed IS NOT NULL ORDER BY closed DESC, ticket_id DESC LIMIT 1) AS resolution_code,
  (SELECT count(*) FROM f AS g WHERE g.station_id = f.station_id AND g.port_number = f.port_number AND g.failure_code = f.failure_code
    AND g.failure_event_id <> f.failure_event_id AND g.opened >= f.resolved AND g.opened < f.resolved + INTERVAL 168 HOUR) AS repeat_failures,
  mean AS avg_packet_loss_pct, high AS packet_loss_high
FROM f LEFT JOIN loss USING (failure_event_id) WHERE resolved IS NOT NULL
