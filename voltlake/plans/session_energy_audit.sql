-- Billed, metered and battery energy of every clean session.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
ids AS (SELECT session_id FROM d GROUP BY session_id HAVING count(*) = 1),
s AS (SELECT d.*,
  CASE WHEN regexp_matches(session_start_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(session_start_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS s,
  CASE WHEN regexp_matches(session_end_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(session_end_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS e
  FROM d JOIN ids ON d.session_id IS NOT DISTINCT FROM ids.session_id),
t AS (SELECT DISTINCT telemetry_id, session_id, power_kw,
  CASE WHEN regexp_matches(event_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(event_ts_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS ts FROM telemetry_events WHERE power_kw IS NOT NULL),
points AS (SELECT session_id, s, e, ts, avg(t.power_kw) AS kw, count(*) AS n FROM s JOIN t USING (session_id) WHERE ts >= s AND ts < e GROUP BY ALL),
steps AS (SELECT session_id, n, kw, coalesce(lead(ts) OVER w, e) AS stop, CASE WHEN lag(ts) OVER w IS NULL THEN s ELSE ts END AS start FROM points WINDOW w AS (PARTITION BY session_id ORDER BY ts)),
m AS (SELECT session_id, CAST(sum(n) AS BIGINT) AS readings, sum(kw * (epoch_us(stop) - epoch_us(start)) / 3.6e9) AS kwh FROM steps GROUP BY ALL)
SELECT s.session_id, coalesce(readings, 0) AS readings, energy_kwh AS billed_kwh, kwh AS metered_kwh,
  battery_kwh * (end_soc_pct - start_soc_pct) / 100 AS battery_kwh, energy_kwh - kwh AS billed_minus_metered_kwh
FROM s LEFT JOIN m USING (session_id) LEFT JOIN vehicles USING (vehicle_id)
