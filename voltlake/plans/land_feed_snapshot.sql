-- Per source and snapshot: rows landed and the earliest fetch time.
SELECT 'stations' AS source, snapshot_id, CAST(count(*) AS BIGINT) AS row_count, CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP) AS first_fetched_at FROM station_feed GROUP BY snapshot_id
UNION ALL
SELECT 'weather', snapshot_id, CAST(count(*) AS BIGINT), CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP) FROM weather_feed GROUP BY snapshot_id
UNION ALL
SELECT 'grid', snapshot_id, CAST(count(*) AS BIGINT), CAST(timezone('UTC', min(fetched_at)) AS TIMESTAMP) FROM grid_feed GROUP BY snapshot_id
