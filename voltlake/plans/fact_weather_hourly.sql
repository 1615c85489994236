-- Newest weather snapshot rows, dated, clock time read as UTC.
WITH snap AS (
  SELECT * FROM weather_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM weather_feed)
),
hours AS (
  SELECT coalesce(meta.station_group, 'unknown') AS station_group, hourly, unnest(generate_series(1, len(hourly.time))) AS i
  FROM snap WHERE hourly.time IS NOT NULL AND len(hourly.time) > 0
)
SELECT CAST(row_number() OVER () AS BIGINT) AS weather_row_id, station_group,
  upper(CASE WHEN strpos(station_group, '_') > 0 THEN regexp_extract(station_group, '[^_]*$') ELSE station_group END) AS state,
  CASE WHEN regexp_matches(substr(hourly.time[i], 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(hourly.time[i], 1, 10) AS DATE) END AS weather_date,
  CASE WHEN regexp_matches(hourly.time[i], '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(hourly.time[i] AS TIMESTAMPTZ)) AS TIMESTAMP) END AS observation_ts_utc,
  hourly.temperature_2m[i] AS temperature_2m, hourly.apparent_temperature[i] AS apparent_temperature,
  hourly.precipitation_probability[i] AS precipitation_probability, hourly.cloud_cover[i] AS cloud_cover,
  hourly.wind_speed_10m[i] AS wind_speed_10m
FROM hours
