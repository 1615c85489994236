-- Newest grid snapshot: state from the balancing area, value parsed leniently.
SELECT
  respondent,
  CASE WHEN respondent = 'ERCO' THEN 'TX' WHEN respondent = 'CISO' THEN 'CA' ELSE 'NA' END AS state,
  period AS period_utc,
  CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
  type AS value_type
FROM grid_feed
WHERE snapshot_id = (SELECT max(snapshot_id) FROM grid_feed)
