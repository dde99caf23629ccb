-- Bookings for the eleven months from July 2025 against the same months a year earlier, night by night, in micros.
WITH stays AS (
    SELECT *, CAST(booked_at AS DATE) AS booked_on, CAST(modified_at AS DATE) AS changed_on,
           coalesce(sign(net_amount) * ((abs(CAST(round(net_amount * 100) AS HUGEINT)) * 20000 + nights) // (2 * nights)), 0) AS micro
    FROM reservations
    WHERE status IN ('confirmed', 'checked_out', 'cancelled') AND nights > 0 AND check_out > check_in
),
nights AS (
    SELECT property_id, micro, CAST(date_trunc('month', g.night) AS DATE) AS month, status <> 'cancelled' AS final,
           coalesce(booked_on <= DATE '2025-06-15', true) AND (status <> 'cancelled' OR coalesce(changed_on > DATE '2025-06-15', false)) AS now,
           coalesce(booked_on <= DATE '2024-06-15', true) AND (status <> 'cancelled' OR coalesce(changed_on > DATE '2024-06-15', false)) AS earlier
    FROM stays s,
         LATERAL (SELECT unnest(generate_series(CAST(s.check_in AS TIMESTAMP), CAST(s.check_out AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night) g
),
counted AS (
    SELECT property_id, month, micro, now, false AS earlier, false AS final FROM nights WHERE month BETWEEN DATE '2025-07-01' AND DATE '2026-05-01'
    UNION ALL
    SELECT property_id, CAST(month + INTERVAL 12 MONTH AS DATE), micro, false, earlier, final FROM nights WHERE month BETWEEN DATE '2024-07-01' AND DATE '2025-05-01'
),
sums AS (
    SELECT property_id, month,
           count(*) FILTER (now) AS nights, coalesce(sum(micro) FILTER (now), 0) AS m,
           count(*) FILTER (earlier) AS nights_then, coalesce(sum(micro) FILTER (earlier), 0) AS m_then,
           count(*) FILTER (final) AS nights_final, coalesce(sum(micro) FILTER (final), 0) AS m_final
    FROM counted WHERE now OR earlier OR final GROUP BY ALL
),
cents AS (
    SELECT *, sign(m) * ((abs(m) + 5000) // 10000) AS c, sign(m_then) * ((abs(m_then) + 5000) // 10000) AS c_then,
           sign(m_final) * ((abs(m_final) + 5000) // 10000) AS c_final
    FROM sums
)
SELECT property_id, month, nights, CAST(CAST(c AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS revenue,
       nights_then, CAST(CAST(c_then AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS revenue_then,
       nights_final, CAST(CAST(c_final AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS revenue_final,
       CAST(CAST(c + c_final - c_then AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2)) AS forecast
FROM cents
