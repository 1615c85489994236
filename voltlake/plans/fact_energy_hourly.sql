-- Newest grid snapshot rows, dated, with the period hour as a UTC instant.
SELECT CAST(row_number() OVER () AS BIGINT) AS energy_row_id, respondent,
  CASE WHEN respondent = 'ERCO' THEN 'TX' WHEN respondent = 'CISO' THEN 'CA' ELSE 'NA' END AS state,
  CASE WHEN regexp_matches(substr(period, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(period, 1, 10) AS DATE) END AS energy_date,
  CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$') THEN TRY_CAST(strptime(period, '%Y-%m-%dT%H') AS TIMESTAMP) END AS period_utc,
  CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
  type AS value_type
FROM grid_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM grid_feed)
