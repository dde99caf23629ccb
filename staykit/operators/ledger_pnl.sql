-- Nine signed P&L lines for every hotel in 2025-05 from recorded channel
-- fees and manual expenses of that exact month.
WITH stays AS (
    SELECT id, property_id, check_in, check_out, nights,
           CASE WHEN net_amount IS NULL THEN NULL
                ELSE sign(net_amount) * ((abs(CAST(round(net_amount * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) END AS rev_micro,
           CASE WHEN ota_commission IS NULL THEN NULL
                ELSE sign(ota_commission) * ((abs(CAST(round(ota_commission * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) END AS fee_micro
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND nights > 0 AND check_out > check_in
),
night_rows AS (
    SELECT s.id, s.property_id, s.rev_micro, s.fee_micro,
           CAST(date_trunc('month', CAST(g.night AS DATE)) AS DATE) AS month
    FROM stays s,
         LATERAL (SELECT unnest(generate_series(CAST(s.check_in AS TIMESTAMP),
                                                CAST(s.check_out AS TIMESTAMP) - INTERVAL 1 DAY,
                                                INTERVAL 1 DAY)) AS night) g
),
sold AS (
    SELECT property_id, month,
           count(DISTINCT id) AS bookings,
           count(*) AS room_nights_sold,
           sum(rev_micro) AS rev_micro,
           sum(fee_micro) AS fee_micro
    FROM night_rows
    GROUP BY property_id, month
),
k AS (
    SELECT property_id, CAST(sum(rev_micro) AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS rev,
           CAST(sum(fee_micro) AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS fee
    FROM night_rows WHERE month = DATE '2025-05-01' GROUP BY property_id
),
e AS (
    SELECT property_id,
           sum(amount) FILTER (WHERE category = 'cleaning') AS cleaning,
           sum(amount) FILTER (WHERE category = 'linen') AS linen,
           sum(amount) FILTER (WHERE category = 'maintenance') AS maintenance,
           sum(amount) FILTER (WHERE category = 'utilities') AS utilities,
           sum(amount) FILTER (WHERE category = 'other') AS other
    FROM expenses WHERE month = DATE '2025-05-01' GROUP BY property_id
),
j AS (
    SELECT h.id AS property_id, h.mgmt_fee_pct AS pct,
           CAST(coalesce(k.rev, 0) AS DECIMAL(28, 6)) AS gross, CAST(coalesce(k.fee, 0) AS DECIMAL(28, 6)) AS ota,
           CAST(coalesce(e.cleaning, 0) AS DECIMAL(28, 6)) AS cleaning, CAST(coalesce(e.linen, 0) AS DECIMAL(28, 6)) AS linen,
           CAST(coalesce(e.maintenance, 0) AS DECIMAL(28, 6)) AS maintenance,
           CAST(coalesce(e.utilities, 0) AS DECIMAL(28, 6)) AS utilities, CAST(coalesce(e.other, 0) AS DECIMAL(28, 6)) AS other
    FROM hotels h LEFT JOIN k ON k.property_id = h.id LEFT JOIN e ON e.property_id = h.id
),
f AS (SELECT *, round(gross * pct / 100, 2) AS mgmt FROM j)
SELECT property_id, line_order, line, CAST(amount AS DECIMAL(28, 6)) AS amount FROM (
    SELECT property_id, 1 AS line_order, 'Gross Revenue' AS line, gross AS amount FROM f
    UNION ALL SELECT property_id, 2, 'OTA Fees', -ota FROM f
    UNION ALL SELECT property_id, 3, 'Cleaning', -cleaning FROM f
    UNION ALL SELECT property_id, 4, 'Linen', -linen FROM f
    UNION ALL SELECT property_id, 5, 'Maintenance', -maintenance FROM f
    UNION ALL SELECT property_id, 6, 'Utilities', -utilities FROM f
    UNION ALL SELECT property_id, 7, 'Other', -other FROM f
    UNION ALL SELECT property_id, 8, 'Management Fee (' || coalesce(printf('%.2f', pct), '') || '%)', -mgmt FROM f
    UNION ALL SELECT property_id, 9, 'Net Profit for Owner',
                     round(gross - ota - cleaning - linen - maintenance - utilities - other - mgmt, 2) FROM f
) l
