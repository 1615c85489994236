-- Per (location group, hour) the forecast of the newest pull holding the hour.
WITH hours AS (
  SELECT snapshot_id, coalesce(meta.station_group, 'unknown') AS station_group, hourly,
         unnest(generate_series(1, len(hourly.time))) AS i
  FROM weather_feed WHERE hourly.time IS NOT NULL AND len(hourly.time) > 0
),
rows AS (
  SELECT station_group,
    CASE WHEN regexp_matches(hourly.time[i], '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(hourly.time[i] AS TIMESTAMPTZ)) AS TIMESTAMP) END AS observation_ts_utc,
    upper(CASE WHEN strpos(station_group, '_') > 0 THEN regexp_extract(station_group, '[^_]*$') ELSE station_group END) AS state,
    hourly.temperature_2m[i] AS temperature_2m, hourly.apparent_temperature[i] AS apparent_temperature,
    hourly.precipitation_probability[i] AS precipitation_probability, hourly.cloud_cover[i] AS cloud_cover,
    hourly.wind_speed_10m[i] AS wind_speed_10m, snapshot_id
  FROM hours
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_group, observation_ts_utc ORDER BY snapshot_id DESC, state DESC NULLS LAST, temperature_2m DESC NULLS LAST,
    apparent_temperature DESC NULLS LAST, precipitation_probability DESC NULLS LAST, cloud_cover DESC NULLS LAST, wind_speed_10m DESC NULLS LAST) AS rn FROM rows
)
SELECT station_group, observation_ts_utc, state, temperature_2m, apparent_temperature, precipitation_probability,
  cloud_cover, wind_speed_10m, snapshot_id
FROM ranked WHERE rn = 1
