-- Tiered price advice for every active hotel-night 2025-06-15 .. 2025-08-14,
-- priced from weekday (else overall) mean rates of the last 90 days.
WITH nights AS (
    SELECT CAST(d AS DATE) AS night
    FROM unnest(generate_series(TIMESTAMP '2025-06-15', TIMESTAMP '2025-08-14', INTERVAL 1 DAY)) t(d)
),
spine AS (
    SELECT h.id AS property_id, n.night,
           CAST(CASE WHEN coalesce(h.total_units, 0) = 0 THEN 1 ELSE h.total_units END AS INTEGER) AS units
    FROM hotels h CROSS JOIN nights n WHERE h.active IS TRUE
),
counted AS (
    SELECT r.property_id, n.night, count(*) AS booked
    FROM reservations r JOIN nights n ON r.check_in <= n.night AND n.night < r.check_out
    WHERE r.status IN ('confirmed', 'checked_out')
    GROUP BY r.property_id, n.night
),
occ AS (
    SELECT s.property_id, s.night, CAST(s.night - DATE '2025-06-15' AS INTEGER) AS days_out,
           CAST(coalesce(c.booked, 0) AS BIGINT) AS booked, s.units,
           CAST(coalesce(c.booked, 0) AS BIGINT) / CAST(s.units AS DOUBLE) * 100.0 AS occupancy_pct
    FROM spine s LEFT JOIN counted c ON c.property_id = s.property_id AND c.night = s.night
),
r AS (
    SELECT property_id, CAST(dayofweek(check_in) AS INTEGER) AS dow,
           CAST(net_amount AS DOUBLE) / nights AS rate
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND check_in >= DATE '2025-03-17'
      AND net_amount > 0 AND nights > 0
),
rates AS (
    SELECT property_id, dow, avg(rate) AS rate, CAST(count(*) AS BIGINT) AS bookings
    FROM r GROUP BY property_id, dow
    UNION ALL
    SELECT property_id, CAST(NULL AS INTEGER) AS dow, avg(rate) AS rate, CAST(count(*) AS BIGINT) AS bookings
    FROM r GROUP BY property_id
),
joined AS (
    SELECT o.*, CASE WHEN d.rate > 0 THEN d.rate ELSE coalesce(a.rate, 0.0) END AS baseline
    FROM occ o
    LEFT JOIN rates d ON d.property_id = o.property_id AND d.dow = CAST(dayofweek(o.night) AS INTEGER)
    LEFT JOIN rates a ON a.property_id = o.property_id AND a.dow IS NULL
),
tiered AS (
    SELECT *,
           CASE WHEN occupancy_pct >= 95 THEN 'raise' WHEN occupancy_pct >= 85 THEN 'raise'
                WHEN occupancy_pct >= 70 THEN 'raise'
                WHEN days_out <= 14 AND occupancy_pct <= 30 THEN 'drop' ELSE 'steady' END AS bucket,
           CASE WHEN occupancy_pct >= 95 THEN 0.20 WHEN occupancy_pct >= 85 THEN 0.12
                WHEN occupancy_pct >= 70 THEN 0.07
                WHEN days_out <= 14 AND occupancy_pct <= 30 THEN
                     CASE WHEN occupancy_pct = 0 AND days_out <= 7 THEN -0.17
                          WHEN occupancy_pct <= 15 THEN -0.12 ELSE -0.07 END
                ELSE 0.0 END AS adjustment,
           CASE WHEN occupancy_pct >= 95 THEN '↑ +15–25% (very full)'
                WHEN occupancy_pct >= 85 THEN '↑ +10–15% (filling fast)'
                WHEN occupancy_pct >= 70 THEN '↑ +5–10%'
                WHEN days_out <= 14 AND occupancy_pct <= 30 THEN
                     CASE WHEN occupancy_pct = 0 AND days_out <= 7 THEN '↓ −15–20% (empty close-in)'
                          WHEN occupancy_pct <= 15 THEN '↓ −10–15%' ELSE '↓ −5–10%' END
                ELSE 'Hold' END AS suggestion
    FROM joined
)
SELECT property_id, night, days_out, booked, units, occupancy_pct, strftime(night, '%a') AS dow_name,
       bucket, CAST(adjustment AS DOUBLE) AS adjustment, suggestion, CAST(baseline AS DOUBLE) AS baseline,
       CASE WHEN baseline > 0 AND adjustment <> 0 THEN baseline * (1 + CAST(adjustment AS DOUBLE)) END AS target_rate
FROM tiered
