-- Per state and date of the newest weather snapshot: mean temperature and precipitation probability.
WITH snap AS (
  SELECT * FROM weather_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM weather_feed)
),
hours AS (
  SELECT coalesce(meta.station_group, 'unknown') AS g, hourly, unnest(generate_series(1, len(hourly.time))) AS i
  FROM snap WHERE hourly.time IS NOT NULL AND len(hourly.time) > 0
),
rows AS (
  SELECT upper(CASE WHEN strpos(g, '_') > 0 THEN regexp_extract(g, '[^_]*$') ELSE g END) AS state,
    CASE WHEN regexp_matches(substr(hourly.time[i], 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(hourly.time[i], 1, 10) AS DATE) END AS weather_date,
    CAST(CAST(hourly.temperature_2m[i] AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS t,
    CAST(CAST(hourly.precipitation_probability[i] AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS p
  FROM hours
),
g AS (SELECT state, weather_date, sum(t) AS ts, count(t) AS tn, sum(p) AS ps, count(p) AS pn FROM rows GROUP BY 1, 2)
SELECT state, weather_date,
  CASE WHEN tn > 0 THEN sign(ts) * ((2 * abs(ts) * 100 + tn * 10000000000) // (2 * tn * 10000000000)) / 100.0 END AS avg_temperature_2m,
  CASE WHEN pn > 0 THEN sign(ps) * ((2 * abs(ps) * 100 + pn * 10000000000) // (2 * pn * 10000000000)) / 100.0 END AS avg_precipitation_probability
FROM g
