-- Realised revenue checking in during the 90 days after 2025-06-15.
SELECT CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(count(*) AS BIGINT) AS bookings
FROM reservations
WHERE status IN ('confirmed', 'checked_out')
  AND check_in > DATE '2025-06-15' AND check_in <= DATE '2025-06-15' + INTERVAL 90 DAY
