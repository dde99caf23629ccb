-- Monthly KPIs computed night by night (as_of 2025-06-15): each realised stay
-- is expanded to its nights with generate_series, the nightly share is rounded
-- half-up to 6 decimals in integer micros, and capacity comes from a separate
-- month series of active units.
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
units AS (
    SELECT property_id, count(*) AS units
    FROM rooms
    WHERE active = true AND property_id IS NOT NULL
    GROUP BY property_id
),
capacity AS (
    SELECT u.property_id, CAST(m.month AS DATE) AS month,
           u.units * (CAST(last_day(CAST(m.month AS DATE)) - CAST(m.month AS DATE) AS BIGINT) + 1) AS available_room_nights
    FROM units u,
         LATERAL (SELECT unnest(generate_series(TIMESTAMP '2022-06-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS month) m
)
SELECT s.property_id,
       s.month,
       CAST(s.bookings AS BIGINT) AS bookings,
       CAST(s.room_nights_sold AS BIGINT) AS room_nights_sold,
       CAST(coalesce(c.available_room_nights, 0) AS BIGINT) AS available_room_nights,
       CAST(s.rev_micro AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS room_revenue,
       CAST(s.fee_micro AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS ota_fees,
       CAST(s.rev_micro AS DOUBLE) / 1000000 / s.room_nights_sold AS adr,
       CASE WHEN coalesce(c.available_room_nights, 0) = 0 THEN NULL
            ELSE s.room_nights_sold / CAST(c.available_room_nights AS DOUBLE) END AS occupancy_rate,
       CASE WHEN coalesce(c.available_room_nights, 0) = 0 THEN NULL
            ELSE CAST(s.rev_micro AS DOUBLE) / 1000000 / c.available_room_nights END AS revpar
FROM sold s
LEFT JOIN capacity c ON c.property_id = s.property_id AND c.month = s.month
