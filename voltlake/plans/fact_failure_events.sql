-- Failures typed and dated by the opening text.
SELECT failure_event_id, station_id,
  CASE WHEN session_id = '' THEN NULL ELSE session_id END AS session_id,
  CASE WHEN regexp_matches(substr(opened_at_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(opened_at_utc, 1, 10) AS DATE) END AS failure_date,
  CASE WHEN regexp_matches(opened_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(opened_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS opened_at_utc,
  CASE WHEN regexp_matches(resolved_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(resolved_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS resolved_at_utc,
  downtime_minutes, severity, failure_code, symptom_summary
FROM failure_events
