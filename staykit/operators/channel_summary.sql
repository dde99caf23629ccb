-- Portfolio channel totals over the 90-day channel mix.
WITH g AS (
    SELECT coalesce(source, 'direct') AS source,
           CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND check_in >= DATE '2025-03-17'
    GROUP BY coalesce(source, 'direct')
),
f AS (
    SELECT source, revenue,
           CAST(sign(revenue) * ((abs(CAST(revenue * 100 AS HUGEINT)) *
                CASE WHEN lower(trim(source)) IN ('booking.com', 'expedia', 'airbnb', 'airbnb (api)', 'agoda') THEN 15
                     WHEN lower(trim(source)) = 'vrbo' THEN 8 ELSE 0 END + 50) // 100) AS HUGEINT) AS fee_cents
    FROM g
),
s AS (
    SELECT sum(revenue) AS total, sum(fee_cents) AS fees,
           coalesce(sum(revenue) FILTER (WHERE lower(source) IN ('direct', 'walk-in', 'phone', 'email')), 0) AS direct
    FROM f
)
SELECT CAST(total AS DECIMAL(28, 2)) AS total_revenue,
       CAST(CAST(fees AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(28, 2)) AS total_fees,
       100.0 * CAST(direct AS DOUBLE) / CAST(total AS DOUBLE) AS direct_share_pct,
       greatest(0.0, (0.25 - 100.0 * CAST(direct AS DOUBLE) / CAST(total AS DOUBLE) / 100) * CAST(total AS DOUBLE) * 0.15) AS saving
FROM s
WHERE total IS NOT NULL AND total <> 0
