-- Owner P&L for every active hotel in 2025-05, computed in integer cents.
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
),
manual AS (
    SELECT property_id, CAST(date_trunc('month', month) AS DATE) AS month,
           coalesce(sum(amount) FILTER (WHERE category = 'cleaning'), 0) * 100 AS cleaning,
           coalesce(sum(amount) FILTER (WHERE category = 'linen'), 0) * 100 AS linen,
           coalesce(sum(amount) FILTER (WHERE category = 'maintenance'), 0) * 100 AS maintenance,
           coalesce(sum(amount) FILTER (WHERE category IN ('utilities', 'other')), 0) * 100 AS other
    FROM expenses GROUP BY property_id, CAST(date_trunc('month', month) AS DATE)
),
lines AS (
    SELECT h.id AS property_id, DATE '2025-05-01' AS month, h.mgmt_fee_pct,
           coalesce((sign(k.rev_micro) * ((abs(k.rev_micro) + 5000) // 10000)), 0) AS gross_c,
           coalesce((sign(f.fee_cent_pct) * ((abs(f.fee_cent_pct) + 50) // 100)), 0) AS ota_c,
           CAST(coalesce(k.bookings, 0) * coalesce(h.cleaning_fee_per_turnover, 0) * 100 + coalesce(e.cleaning, 0) AS HUGEINT) AS cleaning_c,
           CAST(coalesce(k.bookings, 0) * coalesce(h.linen_fee_per_turnover, 0) * 100 + coalesce(e.linen, 0) AS HUGEINT) AS linen_c,
           CAST(coalesce(e.maintenance, 0) AS HUGEINT) AS maintenance_c,
           CAST(coalesce(e.other, 0) AS HUGEINT) AS other_c
    FROM hotels h
    LEFT JOIN kpis k ON k.property_id = h.id AND k.month = DATE '2025-05-01'
    LEFT JOIN fees f ON f.property_id = h.id AND f.month = DATE '2025-05-01'
    LEFT JOIN manual e ON e.property_id = h.id AND e.month = DATE '2025-05-01'
    WHERE h.active IS TRUE
),
fee AS (
    SELECT *, CAST(CAST(mgmt_fee_pct * 100 AS HUGEINT) AS HUGEINT) AS pct_c FROM lines
),
fee2 AS (
    SELECT *, CASE WHEN pct_c IS NULL THEN NULL
                   ELSE sign(gross_c * pct_c) * ((abs(gross_c * pct_c) + 5000) // 10000) END AS mgmt_c
    FROM fee
)
SELECT property_id, month,
       CAST(CAST(gross_c AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS gross,
       CAST(CAST(ota_c AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS ota_fees,
       CAST(CAST(cleaning_c AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS cleaning,
       CAST(CAST(linen_c AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS linen,
       CAST(CAST(maintenance_c AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS maintenance,
       CAST(CAST(other_c AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS other,
       CAST(CAST(mgmt_c AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS mgmt_fee,
       CAST(CAST((gross_c - ota_c - cleaning_c - linen_c - maintenance_c - other_c - mgmt_c) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS net
FROM fee2
