-- Newest weather snapshot: one row per record and forecast hour.
WITH snap AS (
  SELECT * FROM weather_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM weather_feed)
),
hours AS (
  SELECT coalesce(meta.station_group, 'unknown') AS station_group, hourly,
         unnest(generate_series(1, len(hourly.time))) AS i
  FROM snap WHERE hourly.time IS NOT NULL AND len(hourly.time) > 0
)
SELECT
  station_group,
  upper(CASE WHEN strpos(station_group, '_') > 0 THEN regexp_extract(station_group, '[^_]*$') ELSE station_group END) AS state,
  hourly.time[i] AS observation_ts_utc,
  hourly.temperature_2m[i] AS temperature_2m,
  hourly.apparent_temperature[i] AS apparent_temperature,
  hourly.precipitation_probability[i] AS precipitation_probability,
  hourly.cloud_cover[i] AS cloud_cover,
  hourly.wind_speed_10m[i] AS wind_speed_10m
FROM hours
