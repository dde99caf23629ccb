-- Month-to-date revenue from the five agencies (vrbo excluded) and 15% of it.
SELECT CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS ota_revenue,
       0.15 * CAST(coalesce(sum(net_amount), 0) AS DOUBLE) AS lost_to_ota
FROM reservations
WHERE status IN ('confirmed', 'checked_out')
  AND check_in BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'
  AND lower(coalesce(source, '')) IN ('booking.com', 'expedia', 'airbnb', 'airbnb (api)', 'agoda')
