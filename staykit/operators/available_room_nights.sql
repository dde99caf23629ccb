-- Capacity: active units per property times the days of each month from
-- 2022-06 (as_of 2025-06-15 minus 36 months) to 2025-07.
WITH units AS (
    SELECT property_id, count(*) AS units
    FROM rooms WHERE active = true AND property_id IS NOT NULL
    GROUP BY property_id
),
months AS (
    SELECT CAST(m AS DATE) AS month
    FROM unnest(generate_series(TIMESTAMP '2022-06-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) t(m)
)
SELECT u.property_id, m.month, CAST(u.units AS BIGINT) AS units,
       CAST(u.units * (date_diff('day', m.month, CAST(m.month + INTERVAL 1 MONTH AS DATE))) AS BIGINT) AS available_room_nights
FROM units u CROSS JOIN months m
