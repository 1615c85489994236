-- Overlapping sessions by plain pairwise comparison.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
ids AS (SELECT session_id FROM d GROUP BY session_id HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN ids ON d.session_id IS NOT DISTINCT FROM ids.session_id),
sessions AS (
SELECT session_id, station_id, port_number, user_id, vehicle_id,
  CASE WHEN regexp_matches(substr(session_start_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(session_start_utc, 1, 10) AS DATE) END AS session_date,
  CASE WHEN regexp_matches(session_start_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(session_start_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS session_start_utc,
  CASE WHEN regexp_matches(session_end_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(session_end_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS session_end_utc,
  session_duration_minutes, energy_kwh, queue_minutes,
  CAST(CASE WHEN peak_period_flag = 'true' THEN 1 ELSE 0 END AS BIGINT) AS peak_period_flag,
  price_usd, start_soc_pct, end_soc_pct, weather_impact_label
FROM clean
),
timed AS (SELECT session_id, station_id, port_number, vehicle_id, session_start_utc AS s, session_end_utc AS e FROM sessions WHERE session_end_utc > session_start_utc),
ports AS (SELECT x.session_id, count(*) AS n FROM timed x JOIN timed y ON x.station_id = y.station_id AND x.port_number = y.port_number
  AND x.session_id <> y.session_id AND x.s < y.e AND y.s < x.e GROUP BY ALL),
cars AS (SELECT x.session_id, count(*) AS n FROM timed x JOIN timed y ON x.vehicle_id = y.vehicle_id
  AND x.session_id <> y.session_id AND x.s < y.e AND y.s < x.e GROUP BY ALL)
SELECT session_id, station_id, port_number, vehicle_id, coalesce(ports.n, 0) AS port_overlaps, coalesce(cars.n, 0) AS vehicle_overlaps
FROM timed LEFT JOIN ports USING (session_id) LEFT JOIN cars USING (session_id)
WHERE ports.n > 0 OR cars.n > 0
