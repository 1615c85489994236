-- Every vehicle with a dense key by vehicle_id byte order.
SELECT CAST(row_number() OVER (ORDER BY vehicle_id) AS BIGINT) AS vehicle_key, * FROM vehicles
