-- Average stay length of realised bookings per property and check-in month,
-- half-up to 2 decimals computed in integers.
SELECT property_id,
       CAST(date_trunc('month', check_in) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(CAST(sign(sum(nights)) * ((abs(sum(nights)) * 200 + count(*)) // (2 * count(*))) AS DECIMAL(20, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS alos
FROM reservations
WHERE status IN ('confirmed', 'checked_out')
GROUP BY property_id, CAST(date_trunc('month', check_in) AS DATE)
