-- Estimated commission: channel revenue in cents times the trimmed, lower-cased channel's rate.
WITH stays AS (
    SELECT id, property_id, source, check_in, check_out, nights,
           CASE WHEN net_amount IS NULL THEN NULL
                ELSE sign(net_amount) * ((abs(CAST(round(net_amount * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) END AS rev_micro,
           CASE WHEN ota_commission IS NULL THEN NULL
                ELSE sign(ota_commission) * ((abs(CAST(round(ota_commission * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) END AS fee_micro
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND nights > 0 AND check_out > check_in
),
night_rows AS (
    SELECT s.id, s.property_id, s.source, s.rev_micro, s.fee_micro,
           CAST(date_trunc('month', CAST(g.night AS DATE)) AS DATE) AS month
    FROM stays s,
         LATERAL (SELECT unnest(generate_series(CAST(s.check_in AS TIMESTAMP),
                                                CAST(s.check_out AS TIMESTAMP) - INTERVAL 1 DAY,
                                                INTERVAL 1 DAY)) AS night) g
),
units AS (
    SELECT property_id, count(*) AS units FROM rooms
    WHERE active = true AND property_id IS NOT NULL GROUP BY property_id
),
capacity AS (
    SELECT u.property_id, CAST(m.month AS DATE) AS month,
           u.units * (date_diff('day', CAST(m.month AS DATE), CAST(m.month + INTERVAL 1 MONTH AS DATE))) AS available
    FROM units u,
         LATERAL (SELECT unnest(generate_series(TIMESTAMP '2022-06-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS month) m
),
kpis AS (
    SELECT n.property_id, n.month, count(DISTINCT n.id) AS bookings, count(*) AS sold,
           coalesce(max(c.available), 0) AS available,
           sum(n.rev_micro) AS rev_micro, sum(n.fee_micro) AS fee_micro
    FROM night_rows n LEFT JOIN capacity c ON c.property_id = n.property_id AND c.month = n.month
    GROUP BY n.property_id, n.month
),
mix AS (
    SELECT property_id, month, coalesce(source, 'direct') AS source, sum(rev_micro) AS rev_micro,
           count(*) AS nights
    FROM night_rows GROUP BY property_id, month, coalesce(source, 'direct')
),
fees AS (
    SELECT property_id, month,
           sum(coalesce((sign(rev_micro) * ((abs(rev_micro) + 5000) // 10000)), 0) *
               CASE WHEN lower(trim(source)) IN ('booking.com', 'expedia', 'airbnb', 'airbnb (api)', 'agoda') THEN 15
                    WHEN lower(trim(source)) = 'vrbo' THEN 8 ELSE 0 END) AS fee_cent_pct
    FROM mix GROUP BY property_id, month
)
SELECT property_id, month,
       CAST(CAST((sign(fee_cent_pct) * ((abs(fee_cent_pct) + 50) // 100)) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS estimated_ota_fees
FROM fees
