-- Every status, check-in 2024-12-15 .. 2025-12-15, per channel as stored (NULL as 'direct').
SELECT coalesce(source, 'direct') AS source, CAST(count(*) AS BIGINT) AS bookings,
       CAST(round(coalesce(avg(CAST(net_amount AS DECIMAL(18, 6))), 0), 2) AS DECIMAL(18, 2)) AS avg_value,
       CAST(round(coalesce(avg(CAST(nights AS DECIMAL(18, 6))), 0), 2) AS DECIMAL(18, 2)) AS avg_nights,
       CAST(((count(*) FILTER (WHERE status = 'cancelled')) * 2000 + count(*)) // (2 * count(*)) AS DECIMAL(10, 0)) / 10 AS cancel_pct
FROM reservations
WHERE check_in BETWEEN DATE '2024-12-15' AND DATE '2025-12-15'
GROUP BY coalesce(source, 'direct')
