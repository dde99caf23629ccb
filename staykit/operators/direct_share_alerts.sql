-- Active hotels whose direct / walk-in share of the last 30 days' realised revenue is under 5%.
WITH s AS (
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
)
SELECT property_id, name, direct_pct, 'yellow' AS level,
       'Direct bookings only ' || printf('%.1f', round_even(direct_pct, 1)) || '% of revenue — heavy OTA dependence' AS message
FROM p WHERE direct_pct < 5
