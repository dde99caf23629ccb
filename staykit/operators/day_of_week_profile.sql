-- Realised bookings by check-in weekday, 2024-12-15 .. 2025-06-15, with the
-- mean of net / nights over bookings that have a rate.
SELECT CAST(dayofweek(check_in) AS INTEGER) AS dow_num, dayname(min(check_in)) AS dow_name,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(round(coalesce(avg(CASE WHEN nights <> 0 THEN CAST(net_amount AS DECIMAL(18, 6)) / nights END), 0), 2) AS DECIMAL(18, 2)) AS avg_rate
FROM reservations
WHERE status IN ('confirmed', 'checked_out')
  AND check_in BETWEEN DATE '2024-12-15' AND DATE '2025-06-15'
GROUP BY dayofweek(check_in)
