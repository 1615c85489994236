-- Every driver with a dense key by user_id byte order.
SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS user_key, * FROM drivers
