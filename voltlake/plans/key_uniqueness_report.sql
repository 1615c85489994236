-- Repeated, conflicting and null keys of each operational table.
WITH t AS (
  SELECT 'site_profiles' AS table_name, 'station_id' AS key_column, station_id AS k, md5(CAST(s AS VARCHAR)) AS r FROM (SELECT station_id, site_profiles AS s FROM site_profiles)
  UNION ALL SELECT 'drivers', 'user_id', user_id, md5(CAST(s AS VARCHAR)) FROM (SELECT user_id, drivers AS s FROM drivers)
  UNION ALL SELECT 'vehicles', 'vehicle_id', vehicle_id, md5(CAST(s AS VARCHAR)) FROM (SELECT vehicle_id, vehicles AS s FROM vehicles)
  UNION ALL SELECT 'charge_sessions', 'session_id', session_id, md5(CAST(s AS VARCHAR)) FROM (SELECT session_id, charge_sessions AS s FROM charge_sessions)
  UNION ALL SELECT 'telemetry_events', 'telemetry_id', telemetry_id, md5(CAST(s AS VARCHAR)) FROM (SELECT telemetry_id, telemetry_events AS s FROM telemetry_events)
  UNION ALL SELECT 'queue_events', 'queue_event_id', queue_event_id, md5(CAST(s AS VARCHAR)) FROM (SELECT queue_event_id, queue_events AS s FROM queue_events)
  UNION ALL SELECT 'failure_events', 'failure_event_id', failure_event_id, md5(CAST(s AS VARCHAR)) FROM (SELECT failure_event_id, failure_events AS s FROM failure_events)
  UNION ALL SELECT 'maintenance_tickets', 'ticket_id', ticket_id, md5(CAST(s AS VARCHAR)) FROM (SELECT ticket_id, maintenance_tickets AS s FROM maintenance_tickets)
  UNION ALL SELECT 'maintenance_notes', 'note_id', note_id, md5(CAST(s AS VARCHAR)) FROM (SELECT note_id, maintenance_notes AS s FROM maintenance_notes)
),
per_key AS (
  SELECT table_name, key_column, k, count(*) AS n, count(DISTINCT r) AS versions FROM t GROUP BY ALL
)
SELECT table_name, key_column,
  CAST(sum(n) AS BIGINT) AS row_count,
  CAST(coalesce(sum(CASE WHEN k IS NOT NULL THEN n - 1 ELSE 0 END), 0) AS BIGINT) AS surplus_rows,
  CAST(count(*) FILTER (WHERE k IS NOT NULL AND versions > 1) AS BIGINT) AS conflicting_keys,
  CAST(coalesce(sum(CASE WHEN k IS NULL THEN n ELSE 0 END), 0) AS BIGINT) AS null_keys
FROM per_key GROUP BY table_name, key_column
