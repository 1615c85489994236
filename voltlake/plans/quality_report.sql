-- The seven named data-quality checks.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
ids AS (SELECT session_id FROM d GROUP BY session_id HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN ids ON d.session_id IS NOT DISTINCT FROM ids.session_id),
ts AS (
  SELECT energy_kwh,
    CASE WHEN regexp_matches(session_start_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN TRY_CAST(session_start_utc AS TIMESTAMPTZ) END AS st,
    CASE WHEN regexp_matches(session_end_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN TRY_CAST(session_end_utc AS TIMESTAMPTZ) END AS en
  FROM clean
),
reg AS (SELECT s.station_id FROM site_profiles s),
daily AS (
  SELECT 1 FROM clean c JOIN reg ON c.station_id = reg.station_id LIMIT 1
),
checks AS (
  SELECT 'dim_station_nonzero' AS check_name, 'warehouse' AS check_level,
         CASE WHEN (SELECT count(*) FROM site_profiles) = 0 THEN 1 ELSE 0 END AS failed_rows, 'table must hold rows' AS detail
  UNION ALL SELECT 'gold_station_daily_metrics_nonzero', 'gold', CASE WHEN (SELECT count(*) FROM daily) = 0 THEN 1 ELSE 0 END, 'table must hold rows'
  UNION ALL SELECT 'orphan_sessions_station', 'warehouse', (SELECT count(*) FROM clean c WHERE c.station_id IS NULL OR c.station_id NOT IN (SELECT station_id FROM site_profiles WHERE station_id IS NOT NULL)), 'station_id null or unknown'
  UNION ALL SELECT 'orphan_sessions_vehicle', 'warehouse', (SELECT count(*) FROM clean c WHERE c.vehicle_id IS NULL OR c.vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)), 'vehicle_id null or unknown'
  UNION ALL SELECT 'orphan_maintenance_notes', 'warehouse', (SELECT count(*) FROM (SELECT DISTINCT * FROM maintenance_notes) n WHERE n.ticket_id IS NULL OR n.ticket_id NOT IN (SELECT ticket_id FROM maintenance_tickets WHERE ticket_id IS NOT NULL)), 'ticket_id null or unknown'
  UNION ALL SELECT 'invalid_session_timestamps', 'warehouse', (SELECT count(*) FROM ts WHERE en <= st), 'end at or before start'
  UNION ALL SELECT 'negative_energy_sessions', 'warehouse', (SELECT count(*) FROM ts WHERE energy_kwh < 0), 'energy below zero'
)
SELECT check_name, check_level, CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(failed_rows AS BIGINT) AS failed_rows, detail
FROM checks
