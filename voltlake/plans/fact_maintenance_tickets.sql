-- Tickets typed; empty failure links become null.
SELECT ticket_id, station_id, CASE WHEN failure_event_id = '' THEN NULL ELSE failure_event_id END AS failure_event_id,
  ticket_type, priority, status, CASE WHEN regexp_matches(opened_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(opened_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS opened_at_utc, CASE WHEN regexp_matches(closed_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(closed_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS closed_at_utc,
  technician_name, resolution_code, summary
FROM maintenance_tickets
