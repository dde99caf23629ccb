-- Month-to-date revenue over 15 days, projected to June's 30 days.
SELECT CAST(coalesce(sum(net_amount), 0) AS DOUBLE) / 15 * 30 AS forecast
FROM reservations
WHERE status IN ('confirmed', 'checked_out')
  AND check_in BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'
