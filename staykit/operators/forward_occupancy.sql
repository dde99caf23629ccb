-- Booked share of units per active hotel and night, 2025-06-15 .. 2025-08-14,
-- with stays matched to nights by a range join.
WITH nights AS (
    SELECT CAST(d AS DATE) AS night
    FROM unnest(generate_series(TIMESTAMP '2025-06-15', TIMESTAMP '2025-08-14', INTERVAL 1 DAY)) t(d)
),
spine AS (
    SELECT h.id AS property_id, n.night,
           CAST(CASE WHEN coalesce(h.total_units, 0) = 0 THEN 1 ELSE h.total_units END AS INTEGER) AS units
    FROM hotels h CROSS JOIN nights n WHERE h.active IS TRUE
),
counted AS (
    SELECT r.property_id, n.night, count(*) AS booked
    FROM reservations r JOIN nights n ON r.check_in <= n.night AND n.night < r.check_out
    WHERE r.status IN ('confirmed', 'checked_out')
    GROUP BY r.property_id, n.night
)
SELECT s.property_id, s.night, CAST(s.night - DATE '2025-06-15' AS INTEGER) AS days_out,
       CAST(coalesce(c.booked, 0) AS BIGINT) AS booked, s.units,
       CAST(coalesce(c.booked, 0) AS BIGINT) / CAST(s.units AS DOUBLE) * 100.0 AS occupancy_pct
FROM spine s LEFT JOIN counted c ON c.property_id = s.property_id AND c.night = s.night
