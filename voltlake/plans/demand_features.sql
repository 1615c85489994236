-- State-day rows with previous-row lags and calendar features.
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
sd AS (
  SELECT reg.state, s.metric_date, CAST(count(*) AS BIGINT) AS session_count,
    CAST(round(sum(CAST(energy_kwh AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_energy_kwh,
    CAST(round(sum(CAST(price_usd AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_revenue_usd
  FROM (SELECT c.*, CASE WHEN regexp_matches(substr(session_start_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(session_start_utc, 1, 10) AS DATE) END AS metric_date FROM clean c) s JOIN reg ON s.station_id = reg.station_id
  GROUP BY 1, 2
),
demand AS (
  SELECT sd.*, wd.avg_temperature_2m, wd.avg_precipitation_probability, gd.avg_grid_demand_mw
  FROM sd LEFT JOIN wd ON sd.state = wd.state AND sd.metric_date = wd.weather_date
  LEFT JOIN gd ON sd.state = gd.state AND sd.metric_date = gd.energy_date
),
df AS (
  SELECT demand.*,
    lag(session_count) OVER w AS lag_session_count,
    lag(total_energy_kwh) OVER w AS lag_total_energy_kwh,
    lag(avg_grid_demand_mw) OVER w AS lag_avg_grid_demand_mw,
    CAST(isodow(metric_date) - 1 AS BIGINT) AS day_of_week,
    CAST(CASE WHEN isodow(metric_date) - 1 IN (5, 6) THEN 1 WHEN metric_date IS NOT NULL THEN 0 END AS BIGINT) AS is_weekend
  FROM demand WHERE state IS NOT NULL
  WINDOW w AS (PARTITION BY state ORDER BY metric_date ASC NULLS LAST)
),
dfeat AS (
  SELECT * FROM df WHERE lag_session_count IS NOT NULL AND lag_total_energy_kwh IS NOT NULL AND lag_avg_grid_demand_mw IS NOT NULL
)
SELECT state, metric_date, session_count, total_energy_kwh, total_revenue_usd, avg_temperature_2m,
  avg_precipitation_probability, avg_grid_demand_mw, lag_session_count, lag_total_energy_kwh, lag_avg_grid_demand_mw,
  day_of_week, is_weekend
FROM dfeat
