-- Run events folded per run: first start, and the outcome of the latest finish event.
WITH e AS (SELECT DISTINCT run_id, event_at, status, records_upserted, error_message FROM sync_log),
starts AS (SELECT run_id, min(event_at) AS started_at FROM e WHERE status = 'running' GROUP BY run_id),
fin AS (
    SELECT run_id, event_at, status, records_upserted, error_message,
           row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC) AS rn
    FROM e WHERE status <> 'running'
),
runs AS (SELECT DISTINCT run_id FROM e)
SELECT r.run_id, s.started_at, f.event_at AS finished_at,
       coalesce(f.status, 'running') AS status,
       CAST(coalesce(f.records_upserted, 0) AS INTEGER) AS records_upserted,
       substring(f.error_message, 1, 500) AS error_message
FROM runs r
LEFT JOIN starts s ON s.run_id = r.run_id
LEFT JOIN fin f ON f.run_id = r.run_id AND f.rn = 1
