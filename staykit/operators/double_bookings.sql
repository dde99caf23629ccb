-- Nights on which a unit is sold more than once; a new row starts where the night before had other bookings.
WITH stays AS (
    SELECT id, unit_id, check_in, check_out FROM reservations
    WHERE status IN ('confirmed', 'checked_out') AND nights > 0 AND check_out > check_in AND unit_id IS NOT NULL
),
clashes AS (
    SELECT unit_id, CAST(g.night AS DATE) AS night, list_sort(list(DISTINCT id)) AS ids
    FROM stays s,
         LATERAL (SELECT unnest(generate_series(CAST(s.check_in AS TIMESTAMP),
                                                CAST(s.check_out AS TIMESTAMP) - INTERVAL 1 DAY,
                                                INTERVAL 1 DAY)) AS night) g
    GROUP BY ALL HAVING count(DISTINCT id) > 1
),
starts AS (
    SELECT *, CASE WHEN lag(night) OVER w = night - 1 AND lag(ids) OVER w = ids THEN 0 ELSE 1 END AS starts
    FROM clashes WINDOW w AS (PARTITION BY unit_id ORDER BY night)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY unit_id ORDER BY night) AS run FROM starts
)
SELECT unit_id, min(night) AS first_night, max(night) AS last_night, count(*) AS nights, any_value(ids) AS reservation_ids
FROM runs GROUP BY unit_id, run
