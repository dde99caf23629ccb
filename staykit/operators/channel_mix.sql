-- Realised revenue per channel (NULL as 'direct') checking in since 2025-03-17,
-- its share of the total and the commission at the channel's rate.
WITH g AS (
    SELECT coalesce(source, 'direct') AS source, count(*) AS bookings,
           CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND check_in >= DATE '2025-03-17'
    GROUP BY coalesce(source, 'direct')
),
t AS (SELECT sum(revenue) AS total, CAST(sum(revenue) * 100 AS HUGEINT) AS total_c FROM g),
rated AS (
    SELECT g.*, t.total, t.total_c,
           CASE WHEN lower(trim(source)) IN ('booking.com', 'expedia', 'airbnb', 'airbnb (api)', 'agoda') THEN 15
                WHEN lower(trim(source)) = 'vrbo' THEN 8 ELSE 0 END AS rate_pct
    FROM g, t
)
SELECT source, CAST(bookings AS BIGINT) AS bookings, revenue,
       CAST(sign(revenue) * ((abs(CAST(revenue * 100 AS HUGEINT)) * 2000 + total_c) // (2 * total_c)) AS DOUBLE) / 10 AS share_pct,
       rate_pct / 100.0 AS fee_rate,
       CAST(CAST(sign(revenue) * ((abs(CAST(revenue * 100 AS HUGEINT)) * rate_pct + 50) // 100) AS DECIMAL(38, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(28, 2)) AS fee_paid
FROM rated
WHERE total <> 0
