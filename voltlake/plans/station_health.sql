-- One health row per registered station over all history.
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
s AS (SELECT station_id, count(*) AS n, sum(queue_minutes) AS qs, count(queue_minutes) AS qn FROM clean GROUP BY 1),
f AS (SELECT station_id, count(*) AS nf, sum(downtime_minutes) AS down FROM failure_events GROUP BY 1),
t AS (
  SELECT station_id, sum(CAST(CAST(packet_loss_pct AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS pl, count(packet_loss_pct) AS pln
  FROM (SELECT DISTINCT * FROM telemetry_events) GROUP BY 1
)
SELECT reg.station_id, reg.state,
  CAST(coalesce(s.n, 0) AS BIGINT) AS total_sessions,
  CAST(coalesce(f.nf, 0) AS BIGINT) AS total_failures,
  CAST(coalesce(f.down, 0) AS BIGINT) AS total_downtime_minutes,
  coalesce(CASE WHEN s.qn > 0 THEN sign(s.qs) * ((2 * abs(CAST(s.qs AS HUGEINT)) * 100 + s.qn) // (2 * s.qn)) / 100.0 END, 0.0) AS avg_queue_minutes,
  coalesce(CASE WHEN t.pln > 0 THEN sign(t.pl) * ((2 * abs(t.pl) * 1000 + t.pln * 10000000000) // (2 * t.pln * 10000000000)) / 1000.0 END, 0.0) AS avg_packet_loss_pct,
  coalesce(CASE WHEN coalesce(s.n, 0) > 0 THEN ((2 * CAST(coalesce(f.nf, 0) AS HUGEINT) * 100 * 100 + s.n) // (2 * s.n)) / 100.0 END, 0.0) AS failure_rate_per_100_sessions
FROM reg LEFT JOIN s ON reg.station_id = s.station_id
LEFT JOIN f ON reg.station_id = f.station_id
LEFT JOIN t ON reg.station_id = t.station_id
