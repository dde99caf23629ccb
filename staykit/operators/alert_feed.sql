-- Unsold-night and direct-share alerts as one list numbered by hotel name
-- (NULL last), property id, then unsold before direct share.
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
),
s AS (
    SELECT property_id, sum(net_amount) AS total,
           coalesce(sum(net_amount) FILTER (WHERE lower(coalesce(source, 'direct')) IN ('direct', 'walk-in')), 0) AS direct
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out')
      AND check_in BETWEEN DATE '2025-05-16' AND DATE '2025-06-15'
    GROUP BY property_id
),
p AS (
    SELECT h.id AS property_id, h.name, 100.0 * CAST(s.direct AS DOUBLE) / CAST(s.total AS DOUBLE) AS direct_pct
    FROM hotels h JOIN s ON s.property_id = h.id
    WHERE h.active IS TRUE AND s.total > 0
),
unsold AS (
    SELECT property_id, name, sold, available, unsold_pct,
           CASE WHEN unsold_pct > 60 THEN 'red' ELSE 'yellow' END AS level,
           CAST(available - sold AS VARCHAR) || ' unsold nights in next 7 days ('
               || CAST(CAST(round_even(unsold_pct, 0) AS BIGINT) AS VARCHAR) || '% empty)' AS message
    FROM pct
    WHERE unsold_pct > 40
),
direct AS (
    SELECT property_id, name, direct_pct, 'yellow' AS level,
           'Direct bookings only ' || printf('%.1f', round_even(direct_pct, 1)) || '% of revenue — heavy OTA dependence' AS message
    FROM p WHERE direct_pct < 5
),
feed AS (
    SELECT 'unsold' AS kind, level, property_id, name, message, 0 AS k FROM unsold
    UNION ALL
    SELECT 'direct_share' AS kind, level, property_id, name, message, 1 AS k FROM direct
)
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS LAST, property_id, k) AS INTEGER) AS seq,
       kind, level, property_id, name, message
FROM feed
