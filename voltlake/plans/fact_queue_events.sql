-- Queue events typed and dated.
SELECT queue_event_id, station_id, session_id,
  CASE WHEN regexp_matches(substr(event_ts_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(event_ts_utc, 1, 10) AS DATE) END AS queue_date,
  CASE WHEN regexp_matches(event_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(event_ts_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS event_ts_utc,
  queue_depth, estimated_wait_minutes, queue_reason
FROM queue_events
