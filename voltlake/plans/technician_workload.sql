-- Per technician and Monday-start week of opening: tickets by type, closed, mean hours to close.
WITH t AS (
  SELECT technician_name, ticket_type, status,
    CASE WHEN regexp_matches(opened_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(opened_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS op,
    CASE WHEN regexp_matches(closed_at_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN CAST(timezone('UTC', TRY_CAST(closed_at_utc AS TIMESTAMPTZ)) AS TIMESTAMP) END AS cl
  FROM maintenance_tickets
),
g AS (
  SELECT technician_name, CAST(date_trunc('week', op) AS DATE) AS week_start,
    count(*) AS tickets_opened,
    count(*) FILTER (WHERE ticket_type = 'corrective') AS corrective_tickets,
    count(*) FILTER (WHERE ticket_type = 'preventive') AS preventive_tickets,
    count(*) FILTER (WHERE status = 'closed') AS tickets_closed,
    sum(CASE WHEN cl IS NOT NULL AND status = 'closed' THEN CAST(epoch_us(cl) - epoch_us(op) AS HUGEINT) END) AS us,
    count(CASE WHEN cl IS NOT NULL AND status = 'closed' THEN 1 END) AS n
  FROM t WHERE op IS NOT NULL GROUP BY 1, 2
)
SELECT technician_name, week_start,
  CAST(tickets_opened AS BIGINT) AS tickets_opened, CAST(corrective_tickets AS BIGINT) AS corrective_tickets,
  CAST(preventive_tickets AS BIGINT) AS preventive_tickets, CAST(tickets_closed AS BIGINT) AS tickets_closed,
  CASE WHEN n > 0 THEN sign(us) * ((2 * abs(us) * 100 + n * 3600000000) // (2 * n * 3600000000)) / 100.0 END AS avg_hours_to_close
FROM g
