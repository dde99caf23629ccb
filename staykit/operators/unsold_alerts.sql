-- Sold nights from 2025-06-15 to 2025-06-22 counted night by night against a
-- calendar, capacity = units (NULL or 0 as 1) x 7; red above 60%, yellow above 40%.
WITH days AS (
    SELECT CAST(d AS DATE) AS night
    FROM unnest(generate_series(TIMESTAMP '2025-06-15', TIMESTAMP '2025-06-22', INTERVAL 1 DAY)) t(d)
),
sold AS (
    SELECT r.property_id, count(*) AS sold
    FROM reservations r JOIN days ON r.check_in <= days.night AND days.night < r.check_out
    WHERE r.status IN ('confirmed', 'checked_out')
    GROUP BY r.property_id
),
cap AS (
    SELECT h.id AS property_id, h.name,
           CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
           CAST(CASE WHEN coalesce(h.total_units, 0) = 0 THEN 1 ELSE h.total_units END * 7 AS BIGINT) AS available
    FROM hotels h LEFT JOIN sold s ON s.property_id = h.id
    WHERE h.active IS TRUE
),
pct AS (
    SELECT *, 100.0 * (available - sold) / available AS unsold_pct FROM cap
)
SELECT property_id, name, sold, available, unsold_pct,
       CASE WHEN unsold_pct > 60 THEN 'red' ELSE 'yellow' END AS level,
       CAST(available - sold AS VARCHAR) || ' unsold nights in next 7 days ('
           || CAST(CAST(round_even(unsold_pct, 0) AS BIGINT) AS VARCHAR) || '% empty)' AS message
FROM pct
WHERE unsold_pct > 40
