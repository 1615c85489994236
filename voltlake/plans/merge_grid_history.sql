-- Per (respondent, hour, type) the row of the newest pull holding it.
WITH rows AS (
  SELECT respondent,
    CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$') THEN TRY_CAST(strptime(period, '%Y-%m-%dT%H') AS TIMESTAMP) END AS period_utc,
    type AS value_type,
    CASE WHEN respondent = 'ERCO' THEN 'TX' WHEN respondent = 'CISO' THEN 'CA' ELSE 'NA' END AS state,
    CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
    snapshot_id,
    row_number() OVER (PARTITION BY respondent, period, type ORDER BY snapshot_id DESC, value DESC NULLS LAST) AS rn
  FROM grid_feed
)
SELECT respondent, period_utc, value_type, state, value, snapshot_id FROM rows WHERE rn = 1
