-- Notes (once each) and ticket summaries as one document table; nulls become empty text.
SELECT coalesce(note_id, '') AS document_id, coalesce(station_id, '') AS station_id, coalesce(ticket_id, '') AS ticket_id,
  coalesce(note_text, '') AS content, 'maintenance_note' AS source_type, 'Maintenance Note' AS title
FROM (SELECT DISTINCT * FROM maintenance_notes)
UNION ALL
SELECT coalesce(ticket_id, ''), coalesce(station_id, ''), coalesce(ticket_id, ''),
  CASE WHEN summary IS NULL THEN '' ELSE summary || ' Resolution: ' || coalesce(resolution_code, 'unknown') END,
  'maintenance_ticket', 'Maintenance Ticket'
FROM maintenance_tickets
