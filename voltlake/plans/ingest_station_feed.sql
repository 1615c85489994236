-- Newest station snapshot flattened into typed stage rows.
WITH snap AS (
  SELECT * FROM station_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM station_feed)
),
counts AS (
  SELECT *,
    CASE WHEN ev_level2_evse_num IS NULL OR NOT json_valid(ev_level2_evse_num) THEN NULL ELSE ev_level2_evse_num::JSON END AS j1,
    CASE WHEN ev_dc_fast_num IS NULL OR NOT json_valid(ev_dc_fast_num) THEN NULL ELSE ev_dc_fast_num::JSON END AS j2,
    CASE WHEN ev_charging_units IS NULL OR NOT json_valid(ev_charging_units) THEN NULL ELSE ev_charging_units::JSON END AS j3
  FROM snap
)
SELECT
  coalesce(CAST(id AS VARCHAR), '') AS source_station_id,
  station_name, city, state, access_code, ev_network,
  CASE WHEN ev_connector_types IS NULL THEN '' ELSE array_to_string(ev_connector_types, '|') END AS ev_connector_types,
  latitude, longitude,
  CAST(coalesce(CASE json_type(j1)
    WHEN 'ARRAY' THEN json_array_length(j1)
    WHEN 'UBIGINT' THEN TRY_CAST(CAST(j1 AS VARCHAR) AS BIGINT)
    WHEN 'BIGINT' THEN TRY_CAST(CAST(j1 AS VARCHAR) AS BIGINT)
    WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(CAST(j1 AS VARCHAR) AS DOUBLE)) AS BIGINT)
    WHEN 'VARCHAR' THEN coalesce(TRY_CAST(CASE WHEN regexp_matches(j1 ->> '$', '^-?[0-9]+$') THEN j1 ->> '$' END AS BIGINT), 0)
    ELSE 0 END, 0) AS BIGINT) AS ev_level2_evse_num,
  CAST(coalesce(CASE json_type(j2)
    WHEN 'ARRAY' THEN json_array_length(j2)
    WHEN 'UBIGINT' THEN TRY_CAST(CAST(j2 AS VARCHAR) AS BIGINT)
    WHEN 'BIGINT' THEN TRY_CAST(CAST(j2 AS VARCHAR) AS BIGINT)
    WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(CAST(j2 AS VARCHAR) AS DOUBLE)) AS BIGINT)
    WHEN 'VARCHAR' THEN coalesce(TRY_CAST(CASE WHEN regexp_matches(j2 ->> '$', '^-?[0-9]+$') THEN j2 ->> '$' END AS BIGINT), 0)
    ELSE 0 END, 0) AS BIGINT) AS ev_dc_fast_num,
  CAST(coalesce(CASE json_type(j3)
    WHEN 'ARRAY' THEN json_array_length(j3)
    WHEN 'UBIGINT' THEN TRY_CAST(CAST(j3 AS VARCHAR) AS BIGINT)
    WHEN 'BIGINT' THEN TRY_CAST(CAST(j3 AS VARCHAR) AS BIGINT)
    WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(CAST(j3 AS VARCHAR) AS DOUBLE)) AS BIGINT)
    WHEN 'VARCHAR' THEN coalesce(TRY_CAST(CASE WHEN regexp_matches(j3 ->> '$', '^-?[0-9]+$') THEN j3 ->> '$' END AS BIGINT), 0)
    ELSE 0 END, 0) AS BIGINT) AS ev_charging_units
FROM counts
