-- Drivers still charging per segment, first-charge week and weeks since.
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
weeks AS (
  SELECT DISTINCT d.user_id, d.driver_segment, CAST(date_trunc('week', session_date) AS DATE) AS week
  FROM sessions JOIN drivers d ON sessions.user_id = d.user_id WHERE session_date IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT driver_segment, cohort_week, count(*) AS n FROM cohorts JOIN drivers USING (user_id) GROUP BY ALL)
SELECT w.driver_segment, c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS BIGINT) AS weeks_since,
  any_value(s.n) AS cohort_drivers, count(*) AS active_drivers, count(*) / any_value(s.n) AS retention
FROM weeks w JOIN cohorts c USING (user_id)
JOIN sizes s ON s.driver_segment IS NOT DISTINCT FROM w.driver_segment AND s.cohort_week = c.cohort_week
GROUP BY ALL
