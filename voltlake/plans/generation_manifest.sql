-- Newest station snapshot, the seed and each operational table's row count.
SELECT (SELECT max(snapshot_id) FROM station_feed) AS source_snapshot_id, CAST(42 AS BIGINT) AS seed,
  (SELECT count(*) FROM site_profiles) AS stations, (SELECT count(*) FROM drivers) AS users,
  (SELECT count(*) FROM vehicles) AS vehicles, (SELECT count(*) FROM charge_sessions) AS sessions,
  (SELECT count(*) FROM telemetry_events) AS telemetry_events, (SELECT count(*) FROM queue_events) AS queue_events,
  (SELECT count(*) FROM failure_events) AS failure_events, (SELECT count(*) FROM maintenance_tickets) AS maintenance_tickets,
  (SELECT count(*) FROM maintenance_notes) AS maintenance_notes
