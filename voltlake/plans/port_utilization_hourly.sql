-- Per registered station and UTC hour: sessions active, busy port-minutes and utilization of its ports.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
ids AS (SELECT session_id FROM d GROUP BY session_id HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN ids ON d.session_id IS NOT DISTINCT FROM ids.session_id),
feed AS (
  SELECT coalesce(CAST(id AS VARCHAR), '') AS source_station_id, min({'state': state}) AS f
  FROM station_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM station_feed) GROUP BY 1
),
reg AS (
  SELECT s.station_id, coalesce(s.state, f.f.state) AS state, s.port_count
  FROM site_profiles s LEFT JOIN feed f ON s.source_station_id = f.source_station_id
),
iv AS (
  SELECT station_id,
    CASE WHEN regexp_matches(session_start_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(session_start_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS s,
    CASE WHEN regexp_matches(session_end_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(session_end_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS e
  FROM clean WHERE station_id IS NOT NULL
),
hours AS (
  SELECT station_id, s, e, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM iv WHERE s IS NOT NULL AND e IS NOT NULL AND e > s
),
busy AS (
  SELECT station_id, hour_start, count(*) AS n,
    sum(CAST(epoch_us(least(e, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour_start)) AS HUGEINT)) AS us
  FROM hours GROUP BY 1, 2
)
SELECT b.station_id, r.state, b.hour_start, CAST(b.n AS BIGINT) AS sessions_active,
  ((2 * b.us * 100 + 60000000) // (2 * 60000000)) / 100.0 AS busy_port_minutes,
  ((2 * b.us * 100 * 100 + greatest(coalesce(r.port_count, 1), 1) * 3600000000) // (2 * greatest(coalesce(r.port_count, 1), 1) * 3600000000)) / 100.0 AS utilization_pct
FROM busy b JOIN reg r ON b.station_id = r.station_id
