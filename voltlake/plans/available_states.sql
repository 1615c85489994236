-- Distinct non-null registry states (site value, else newest directory value), byte order.
WITH feed AS (
  SELECT coalesce(CAST(id AS VARCHAR), '') AS source_station_id, min({'state': state}) AS f
  FROM station_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM station_feed) GROUP BY 1
)
SELECT DISTINCT coalesce(s.state, f.f.state) AS state
FROM site_profiles s LEFT JOIN feed f ON s.source_station_id = f.source_station_id
WHERE coalesce(s.state, f.f.state) IS NOT NULL
ORDER BY state
