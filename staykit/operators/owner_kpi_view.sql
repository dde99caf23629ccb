-- The KPI overview rows of each login email's reachable properties.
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
k AS (SELECT * FROM kpis WHERE month > DATE '2024-05-01'),
overview AS (
    SELECT property_id, month, CAST(rev_micro AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS room_revenue,
           CASE WHEN available = 0 THEN NULL ELSE sold / CAST(available AS DOUBLE) END AS occupancy_rate,
           CAST(rev_micro AS DOUBLE) / 1000000 / sold AS adr,
           CASE WHEN available = 0 THEN NULL ELSE CAST(rev_micro AS DOUBLE) / 1000000 / available END AS revpar,
           CAST(bookings AS BIGINT) AS bookings,
           month = max(month) OVER (PARTITION BY property_id) AS latest
    FROM k
),
reach AS (
    SELECT u.email, h.id AS property_id, h.name, h.location, h.currency, h.mgmt_fee_pct, a.is_admin
    FROM app_users u
    JOIN owner_access a ON a.user_id = u.id
    JOIN hotels h ON h.id = a.property_id
    WHERE h.active IS TRUE AND u.email IS NOT NULL
),
access AS (
    SELECT DISTINCT email, property_id, name, location, currency, mgmt_fee_pct,
           coalesce(bool_or(coalesce(is_admin, false)) OVER (PARTITION BY email), false) AS is_admin
    FROM reach
)
SELECT a.email, o.property_id, o.month, o.room_revenue, o.occupancy_rate, o.adr, o.revpar,
       o.bookings, o.latest
FROM overview o JOIN (SELECT DISTINCT email, property_id FROM access) a ON a.property_id = o.property_id
