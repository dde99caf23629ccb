-- One row per night of every realised stay (check-out night excluded), with
-- the stay's net amount and channel fee split evenly and rounded half-up to
-- 6 decimals in integer micros.
WITH stays AS (
    SELECT id, property_id, unit_id, source, check_in, check_out, nights,
           CASE WHEN net_amount IS NULL THEN NULL
                ELSE sign(net_amount) * ((abs(CAST(round(net_amount * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) END AS rev_micro,
           CASE WHEN ota_commission IS NULL THEN NULL
                ELSE sign(ota_commission) * ((abs(CAST(round(ota_commission * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)) END AS fee_micro
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND nights > 0 AND check_out > check_in
)
SELECT s.id AS reservation_id, CAST(g.night AS DATE) AS night, s.property_id, s.unit_id, s.source,
       CAST(CAST(s.rev_micro AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6)) AS room_revenue_for_night,
       CAST(CAST(s.fee_micro AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6)) AS ota_fee_for_night
FROM stays s,
     LATERAL (SELECT unnest(generate_series(CAST(s.check_in AS TIMESTAMP),
                                            CAST(s.check_out AS TIMESTAMP) - INTERVAL 1 DAY,
                                            INTERVAL 1 DAY)) AS night) g
