-- Realised bookings since 2024-06-15 by days between the UTC booking date and check-in.
WITH r AS (
    SELECT net_amount,
           CAST(check_in - CAST(booked_at AS DATE) AS INTEGER) AS lead
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND booked_at IS NOT NULL
      AND check_in >= DATE '2024-06-15'
),
b AS (
    SELECT net_amount, CASE WHEN lead < 0 THEN 0 WHEN lead <= 7 THEN 1 WHEN lead <= 30 THEN 2
                            WHEN lead <= 90 THEN 3 ELSE 4 END AS bucket
    FROM r
)
SELECT CAST(bucket AS INTEGER) AS bucket,
       CASE bucket WHEN 0 THEN 'Same day' WHEN 1 THEN '1-7 days' WHEN 2 THEN '8-30 days'
                   WHEN 3 THEN '31-90 days' ELSE '90+ days' END AS lead_time,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(round(coalesce(avg(CAST(net_amount AS DECIMAL(18, 6))), 0), 2) AS DECIMAL(18, 2)) AS avg_value
FROM b GROUP BY bucket
