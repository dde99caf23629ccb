-- Latest finish among runs whose latest finish event is a success.
WITH e AS (SELECT DISTINCT run_id, event_at, status FROM sync_log WHERE status <> 'running'),
fin AS (SELECT run_id, event_at, status,
               row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC) AS rn FROM e)
SELECT max(event_at) FILTER (WHERE status = 'success') AS last_success FROM fin WHERE rn = 1
