-- Clean sessions typed, dated by the start text, with a 0/1 peak flag.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
ids AS (SELECT session_id FROM d GROUP BY session_id HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN ids ON d.session_id IS NOT DISTINCT FROM ids.session_id)
SELECT session_id, station_id, user_id, vehicle_id,
  CASE WHEN regexp_matches(substr(session_start_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(session_start_utc, 1, 10) AS DATE) END AS session_date,
  CASE WHEN regexp_matches(session_start_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(session_start_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS session_start_utc,
  CASE WHEN regexp_matches(session_end_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(session_end_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS session_end_utc,
  session_duration_minutes, energy_kwh, queue_minutes,
  CAST(CASE WHEN peak_period_flag = 'true' THEN 1 ELSE 0 END AS BIGINT) AS peak_period_flag,
  price_usd, start_soc_pct, end_soc_pct, weather_impact_label
FROM clean
