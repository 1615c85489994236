-- Per station and event-time hour: queue events, deepest queue and mean estimated wait.
WITH q AS (
  SELECT station_id, queue_depth, estimated_wait_minutes,
    CASE WHEN regexp_matches(event_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(event_ts_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS ts
  FROM queue_events
),
g AS (
  SELECT station_id, date_trunc('hour', ts) AS window_start, count(*) AS n, max(queue_depth) AS d,
    sum(estimated_wait_minutes) AS ws, count(estimated_wait_minutes) AS wn
  FROM q WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, window_start, CAST(n AS BIGINT) AS queue_events, CAST(d AS BIGINT) AS max_queue_depth,
  CASE WHEN wn > 0 THEN sign(ws) * ((2 * abs(CAST(ws AS HUGEINT)) * 100 + wn) // (2 * wn)) / 100.0 END AS avg_wait_minutes
FROM g
