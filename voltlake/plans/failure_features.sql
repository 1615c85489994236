-- Station-day rows with health, five lags, prior-failure flag, calendar and label.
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
w_hours AS (
  SELECT coalesce(meta.station_group, 'unknown') AS g, hourly, unnest(generate_series(1, len(hourly.time))) AS i
  FROM weather_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM weather_feed) AND hourly.time IS NOT NULL AND len(hourly.time) > 0
),
w_rows AS (
  SELECT upper(CASE WHEN strpos(g, '_') > 0 THEN regexp_extract(g, '[^_]*$') ELSE g END) AS state,
    CASE WHEN regexp_matches(substr(hourly.time[i], 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(hourly.time[i], 1, 10) AS DATE) END AS weather_date,
    CAST(CAST(hourly.temperature_2m[i] AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS t, CAST(CAST(hourly.precipitation_probability[i] AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS p
  FROM w_hours
),
wd AS (
  SELECT state, weather_date,
    CASE WHEN count(t) > 0 THEN sign(sum(t)) * ((2 * abs(sum(t)) * 100 + count(t) * 10000000000) // (2 * count(t) * 10000000000)) / 100.0 END AS avg_temperature_2m,
    CASE WHEN count(p) > 0 THEN sign(sum(p)) * ((2 * abs(sum(p)) * 100 + count(p) * 10000000000) // (2 * count(p) * 10000000000)) / 100.0 END AS avg_precipitation_probability
  FROM w_rows GROUP BY 1, 2
),
g_rows AS (
  SELECT CASE WHEN respondent = 'ERCO' THEN 'TX' WHEN respondent = 'CISO' THEN 'CA' ELSE 'NA' END AS state,
    CASE WHEN regexp_matches(substr(period, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(period, 1, 10) AS DATE) END AS energy_date,
    CAST(CAST(CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS v
  FROM grid_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM grid_feed)
),
gd AS (SELECT state, energy_date, CASE WHEN count(v) > 0 THEN sign(sum(v)) * ((2 * abs(sum(v)) * 100 + count(v) * 10000000000) // (2 * count(v) * 10000000000)) / 100.0 END AS avg_grid_demand_mw FROM g_rows GROUP BY 1, 2),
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
),
sdf AS (
  SELECT daily.station_id, daily.metric_date, daily.state, daily.traffic_segment, daily.port_count, daily.session_count,
    daily.total_energy_kwh, daily.avg_queue_minutes, daily.queue_event_count, daily.failure_event_count,
    wd.avg_temperature_2m, wd.avg_precipitation_probability, gd.avg_grid_demand_mw
  FROM daily LEFT JOIN wd ON daily.state = wd.state AND daily.metric_date = wd.weather_date
  LEFT JOIN gd ON daily.state = gd.state AND daily.metric_date = gd.energy_date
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
),
ff AS (
  SELECT sdf.*, health.avg_packet_loss_pct, health.failure_rate_per_100_sessions, health.total_failures,
    lag(sdf.session_count) OVER w AS lag_session_count,
    lag(sdf.total_energy_kwh) OVER w AS lag_total_energy_kwh,
    lag(sdf.avg_queue_minutes) OVER w AS lag_avg_queue_minutes,
    lag(sdf.queue_event_count) OVER w AS lag_queue_event_count,
    lag(sdf.avg_grid_demand_mw) OVER w AS lag_avg_grid_demand_mw,
    CAST(CASE WHEN lag(sdf.failure_event_count) OVER w > 0 THEN 1 ELSE 0 END AS BIGINT) AS prior_failure_flag,
    CAST(isodow(sdf.metric_date) - 1 AS BIGINT) AS day_of_week,
    CAST(CASE WHEN isodow(sdf.metric_date) - 1 IN (5, 6) THEN 1 WHEN sdf.metric_date IS NOT NULL THEN 0 END AS BIGINT) AS is_weekend,
    CAST(CASE WHEN sdf.failure_event_count > 0 THEN 1 ELSE 0 END AS BIGINT) AS failure_target
  FROM sdf LEFT JOIN health ON sdf.station_id = health.station_id
  WINDOW w AS (PARTITION BY sdf.station_id ORDER BY sdf.metric_date ASC NULLS LAST)
),
fail AS (
  SELECT station_id, metric_date, state, traffic_segment, port_count, session_count, total_energy_kwh, avg_queue_minutes,
    queue_event_count, failure_event_count, avg_temperature_2m, avg_precipitation_probability, avg_grid_demand_mw,
    avg_packet_loss_pct, failure_rate_per_100_sessions, total_failures, lag_session_count, lag_total_energy_kwh,
    lag_avg_queue_minutes, lag_queue_event_count, lag_avg_grid_demand_mw, prior_failure_flag, day_of_week, is_weekend, failure_target
  FROM ff
  WHERE lag_session_count IS NOT NULL AND lag_total_energy_kwh IS NOT NULL AND lag_avg_queue_minutes IS NOT NULL
    AND lag_queue_event_count IS NOT NULL AND lag_avg_grid_demand_mw IS NOT NULL
)
SELECT * FROM fail
