-- Per registry state and session connector type: sessions, energy and share of the state's sessions.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
ids AS (SELECT session_id FROM d GROUP BY session_id HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN ids ON d.session_id IS NOT DISTINCT FROM ids.session_id),
feed AS (
  SELECT coalesce(CAST(id AS VARCHAR), '') AS source_station_id, min({'state': state}) AS f
  FROM station_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM station_feed) GROUP BY 1
),
reg AS (
  SELECT s.station_id, coalesce(s.state, f.f.state) AS state
  FROM site_profiles s LEFT JOIN feed f ON s.source_station_id = f.source_station_id
),
g AS (
  SELECT reg.state, c.connector_type, count(*) AS n, sum(CAST(c.energy_kwh AS DECIMAL(28,10))) AS e
  FROM clean c JOIN reg ON c.station_id = reg.station_id
  GROUP BY 1, 2
),
t AS (SELECT *, sum(n) OVER (PARTITION BY state) AS total FROM g)
SELECT state, connector_type, CAST(n AS BIGINT) AS sessions, CAST(round(e, 2) AS DOUBLE) AS total_energy_kwh,
  ((2 * CAST(n AS HUGEINT) * 100 * 100 + total) // (2 * total)) / 100.0 AS share_of_state_sessions_pct
FROM t
