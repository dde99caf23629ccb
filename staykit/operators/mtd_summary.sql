-- Month-to-date realised revenue and bookings by check-in (as_of 2025-06-15).
SELECT CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS revenue_mtd,
       CAST(count(*) AS BIGINT) AS bookings_mtd
FROM reservations
WHERE status IN ('confirmed', 'checked_out')
  AND check_in BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'
