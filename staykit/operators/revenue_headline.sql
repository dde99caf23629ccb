-- The five headline figures, each from its own scalar subquery.
WITH r AS (SELECT * FROM reservations WHERE status IN ('confirmed', 'checked_out')),
mtd AS (SELECT coalesce(sum(net_amount), 0) AS rev, count(*) AS n
        FROM r WHERE check_in BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'),
ota AS (SELECT coalesce(sum(net_amount), 0) AS rev
        FROM r WHERE check_in BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'
          AND lower(coalesce(source, '')) IN ('booking.com', 'expedia', 'airbnb', 'airbnb (api)', 'agoda')),
ahead AS (SELECT coalesce(sum(net_amount), 0) AS rev
          FROM r WHERE check_in > DATE '2025-06-15' AND check_in <= DATE '2025-09-13')
SELECT CAST(mtd.rev AS DECIMAL(28, 2)) AS revenue_mtd,
       CAST(mtd.n AS BIGINT) AS bookings_mtd,
       CAST(mtd.rev AS DOUBLE) / 15 * 30 AS forecast,
       0.15 * CAST(ota.rev AS DOUBLE) AS lost_to_ota,
       CAST(ahead.rev AS DECIMAL(28, 2)) AS booked_next_90
FROM mtd, ota, ahead
