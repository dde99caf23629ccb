-- Mean nightly rate per property and check-in weekday, and per property
-- overall, from realised paid stays checking in since 2025-03-17.
WITH r AS (
    SELECT property_id, CAST(dayofweek(check_in) AS INTEGER) AS dow,
           CAST(net_amount AS DOUBLE) / nights AS rate
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND check_in >= DATE '2025-03-17'
      AND net_amount > 0 AND nights > 0
)
SELECT property_id, dow, avg(rate) AS rate, CAST(count(*) AS BIGINT) AS bookings
FROM r GROUP BY property_id, dow
UNION ALL
SELECT property_id, CAST(NULL AS INTEGER) AS dow, avg(rate) AS rate, CAST(count(*) AS BIGINT) AS bookings
FROM r GROUP BY property_id
