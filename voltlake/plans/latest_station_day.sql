-- Each station's station-day row of greatest date.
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
q AS (SELECT session_id, count(DISTINCT queue_event_id) AS nq FROM queue_events GROUP BY session_id),
fl AS (
  SELECT station_id, CASE WHEN regexp_matches(substr(opened_at_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(opened_at_utc, 1, 10) AS DATE) END AS d, count(DISTINCT failure_event_id) AS nf
  FROM failure_events GROUP BY 1, 2
),
s AS (
  SELECT c.*, CASE WHEN regexp_matches(substr(session_start_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(session_start_utc, 1, 10) AS DATE) END AS metric_date, coalesce(q.nq, 0) AS nq
  FROM clean c LEFT JOIN q ON c.session_id = q.session_id
),
g AS (
  SELECT s.station_id, s.metric_date, count(*) AS n,
    sum(CAST(energy_kwh AS DECIMAL(28,10))) AS e, sum(CAST(price_usd AS DECIMAL(28,10))) AS r,
    sum(session_duration_minutes) AS ds, count(session_duration_minutes) AS dn,
    sum(queue_minutes) AS qs, count(queue_minutes) AS qn, sum(nq) AS nq
  FROM s WHERE s.station_id IS NOT NULL GROUP BY 1, 2
),
daily AS (
  SELECT g.station_id, g.metric_date, reg.state, reg.traffic_segment, reg.port_count,
    CAST(n AS BIGINT) AS session_count,
    CAST(round(e, 2) AS DOUBLE) AS total_energy_kwh,
    CAST(round(r, 2) AS DOUBLE) AS total_revenue_usd,
    CASE WHEN dn > 0 THEN sign(ds) * ((2 * abs(CAST(ds AS HUGEINT)) * 100 + dn) // (2 * dn)) / 100.0 END AS avg_session_duration_minutes,
    CASE WHEN qn > 0 THEN sign(qs) * ((2 * abs(CAST(qs AS HUGEINT)) * 100 + qn) // (2 * qn)) / 100.0 END AS avg_queue_minutes,
    CAST(nq AS BIGINT) AS queue_event_count,
    CAST(coalesce(fl.nf, 0) AS BIGINT) AS failure_event_count
  FROM g JOIN reg ON g.station_id = reg.station_id
  LEFT JOIN fl ON g.station_id = fl.station_id AND g.metric_date = fl.d
)
SELECT station_id, metric_date, state, session_count, total_energy_kwh, total_revenue_usd, avg_session_duration_minutes,
  avg_queue_minutes, queue_event_count, failure_event_count
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY metric_date DESC) AS rn FROM daily WHERE metric_date IS NOT NULL)
WHERE rn = 1
