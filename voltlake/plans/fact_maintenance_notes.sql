-- Notes once each, dated; text kept as is.
SELECT note_id, ticket_id, station_id, CASE WHEN regexp_matches(substr(note_ts_utc, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(note_ts_utc, 1, 10) AS DATE) END AS note_date, CASE WHEN regexp_matches(note_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(note_ts_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS note_ts_utc,
  author_role, sop_reference, parts_used, note_text
FROM (SELECT DISTINCT * FROM maintenance_notes)
