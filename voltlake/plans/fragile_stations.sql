-- Per state, the twelve stations with the highest failure rate, then mean queue time.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
ids AS (SELECT session_id FROM d GROUP BY session_id HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN ids ON d.session_id IS NOT DISTINCT FROM ids.session_id),
feed AS (
  SELECT coalesce(CAST(id AS VARCHAR), '') AS source_station_id,
         min({'station_name': station_name, 'ev_network': ev_network, 'city': city, 'state': state, 'access_code': access_code}) AS f
  FROM station_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM station_feed) GROUP BY 1
),
reg AS (
  SELECT s.station_id, coalesce(s.state, f.f.state) AS state, s.traffic_segment, s.port_count
  FROM site_profiles s LEFT JOIN feed f ON s.source_station_id = f.source_station_id
),
sh AS (SELECT station_id, count(*) AS n, sum(queue_minutes) AS qs, count(queue_minutes) AS qn FROM clean GROUP BY 1),
fh AS (SELECT station_id, count(*) AS nf, sum(downtime_minutes) AS down FROM failure_events GROUP BY 1),
th AS (
  SELECT station_id, sum(CAST(CAST(packet_loss_pct AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS pl, count(packet_loss_pct) AS pln
  FROM (SELECT DISTINCT * FROM telemetry_events) GROUP BY 1
),
health AS (
  SELECT reg.station_id, reg.state,
    CAST(coalesce(sh.n, 0) AS BIGINT) AS total_sessions,
    CAST(coalesce(fh.nf, 0) AS BIGINT) AS total_failures,
    coalesce(CASE WHEN sh.qn > 0 THEN sign(sh.qs) * ((2 * abs(CAST(sh.qs AS HUGEINT)) * 100 + sh.qn) // (2 * sh.qn)) / 100.0 END, 0.0) AS avg_queue_minutes,
    coalesce(CASE WHEN th.pln > 0 THEN sign(th.pl) * ((2 * abs(th.pl) * 1000 + th.pln * 10000000000) // (2 * th.pln * 10000000000)) / 1000.0 END, 0.0) AS avg_packet_loss_pct,
    coalesce(CASE WHEN coalesce(sh.n, 0) > 0 THEN ((2 * CAST(coalesce(fh.nf, 0) AS HUGEINT) * 10000 + sh.n) // (2 * sh.n)) / 100.0 END, 0.0) AS failure_rate_per_100_sessions
  FROM reg LEFT JOIN sh ON reg.station_id = sh.station_id LEFT JOIN fh ON reg.station_id = fh.station_id LEFT JOIN th ON reg.station_id = th.station_id
)
SELECT state, rank, station_id, failure_rate_per_100_sessions, avg_queue_minutes, total_sessions, total_failures
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY coalesce(failure_rate_per_100_sessions, 0) DESC,
    coalesce(avg_queue_minutes, 0) DESC, station_id ASC) AS BIGINT) AS rank
  FROM health WHERE state IS NOT NULL
) WHERE rank <= 12
