-- Commission that channels should have charged, against what was recorded, from nightly shares in micros.
WITH stays AS (
    SELECT id, property_id, lower(trim(source)) AS channel, check_in, check_out, ota_commission,
           sign(net_amount) * ((abs(CAST(round(net_amount * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) AS rev_micro,
           sign(ota_commission) * ((abs(CAST(round(ota_commission * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) AS fee_micro
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND nights > 0 AND check_out > check_in
),
night_rows AS (
    SELECT s.*, CAST(date_trunc('month', g.night) AS DATE) AS month,
           CASE WHEN channel IN ('booking.com', 'expedia', 'airbnb', 'airbnb (api)', 'agoda') THEN 15
                WHEN channel = 'vrbo' THEN 8 ELSE 0 END AS pct
    FROM stays s,
         LATERAL (SELECT unnest(generate_series(CAST(s.check_in AS TIMESTAMP),
                                                CAST(s.check_out AS TIMESTAMP) - INTERVAL 1 DAY,
                                                INTERVAL 1 DAY)) AS night) g
),
sums AS (
    SELECT property_id, month, channel, pct, count(DISTINCT id) AS bookings,
           count(DISTINCT id) FILTER (WHERE coalesce(ota_commission, 0) = 0) AS unrecorded,
           coalesce(sum(rev_micro), 0) AS rev, coalesce(sum(fee_micro), 0) AS fee
    FROM night_rows WHERE pct > 0 GROUP BY ALL
),
cents AS (
    SELECT *, sign(rev) * ((abs(rev) + 5000) // 10000) AS rev_cents, sign(fee) * ((abs(fee) + 5000) // 10000) AS fee_cents FROM sums
),
due AS (
    SELECT *, sign(rev_cents) * ((abs(rev_cents) * pct + 50) // 100) AS due_cents FROM cents
)
SELECT property_id, month, channel, bookings, unrecorded,
       CAST(CAST(rev_cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS revenue,
       CAST(CAST(fee_cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS recorded,
       CAST(CAST(due_cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS expected,
       CAST(CAST(due_cents - fee_cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS gap
FROM due
