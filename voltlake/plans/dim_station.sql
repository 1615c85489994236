-- Site registry with directory fallbacks from the newest snapshot and a dense key.
WITH feed AS (
  SELECT coalesce(CAST(id AS VARCHAR), '') AS source_station_id,
         min({'station_name': station_name, 'ev_network': ev_network, 'city': city, 'state': state, 'access_code': access_code}) AS f
  FROM station_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM station_feed)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY s.station_id) AS BIGINT) AS station_key,
  s.station_id, s.source_station_id,
  coalesce(s.station_name, f.f.station_name) AS station_name,
  coalesce(s.network, f.f.ev_network) AS network,
  coalesce(s.city, f.f.city) AS city,
  coalesce(s.state, f.f.state) AS state,
  coalesce(s.access_code, f.f.access_code) AS access_code,
  s.connector_types, s.port_count, s.site_power_kw, s.traffic_segment, s.traffic_score, s.station_age_years
FROM site_profiles s LEFT JOIN feed f ON s.source_station_id = f.source_station_id
