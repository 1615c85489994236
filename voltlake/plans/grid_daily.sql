-- Per state and date of the newest grid snapshot: mean value over all respondents and types.
WITH rows AS (
  SELECT CASE WHEN respondent = 'ERCO' THEN 'TX' WHEN respondent = 'CISO' THEN 'CA' ELSE 'NA' END AS state,
    CASE WHEN regexp_matches(substr(period, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(period, 1, 10) AS DATE) END AS energy_date,
    CAST(CAST(CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS v
  FROM grid_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM grid_feed)
),
g AS (SELECT state, energy_date, sum(v) AS vs, count(v) AS vn FROM rows GROUP BY 1, 2)
SELECT state, energy_date,
  CASE WHEN vn > 0 THEN sign(vs) * ((2 * abs(vs) * 100 + vn * 10000000000) // (2 * vn * 10000000000)) / 100.0 END AS avg_grid_demand_mw
FROM g
