-- Document counts per source type plus the total (null source type).
WITH docs AS (
  SELECT 'maintenance_note' AS source_type FROM (SELECT DISTINCT * FROM maintenance_notes)
  UNION ALL SELECT 'maintenance_ticket' FROM maintenance_tickets
)
SELECT source_type, CAST(count(*) AS BIGINT) AS document_count FROM docs GROUP BY ROLLUP (source_type)
