-- Channel mix by stay night (as stored, NULL as 'direct'), expanding each
-- realised stay to its nights and rounding each nightly share in micros.
WITH stays AS (
    SELECT id, property_id, coalesce(source, 'direct') AS source, check_in, check_out, nights,
           CASE WHEN net_amount IS NULL THEN NULL
                ELSE sign(net_amount) * ((abs(CAST(round(net_amount * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) END AS rev_micro
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND nights > 0 AND check_out > check_in
),
night_rows AS (
    SELECT s.property_id, s.source, s.rev_micro,
           CAST(date_trunc('month', CAST(g.night AS DATE)) AS DATE) AS month
    FROM stays s,
         LATERAL (SELECT unnest(generate_series(CAST(s.check_in AS TIMESTAMP),
                                                CAST(s.check_out AS TIMESTAMP) - INTERVAL 1 DAY,
                                                INTERVAL 1 DAY)) AS night) g
)
SELECT property_id, month, source,
       CAST(sum(rev_micro) AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS revenue,
       CAST(count(*) AS BIGINT) AS nights
FROM night_rows
GROUP BY property_id, month, source
