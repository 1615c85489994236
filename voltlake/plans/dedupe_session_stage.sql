-- One row per session id whose deliveries are all identical.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
ids AS (SELECT session_id FROM d GROUP BY session_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN ids ON d.session_id IS NOT DISTINCT FROM ids.session_id
