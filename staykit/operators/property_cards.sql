-- Per active hotel: realised revenue and bookings month to date and in the next 30 days.
SELECT h.id AS property_id, h.name, h.total_units,
       CAST(coalesce((SELECT sum(net_amount) FROM reservations r
                      WHERE r.property_id = h.id AND r.status IN ('confirmed', 'checked_out')
                        AND r.check_in BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'), 0) AS DECIMAL(28, 2)) AS revenue_mtd,
       CAST((SELECT count(*) FROM reservations r
             WHERE r.property_id = h.id AND r.status IN ('confirmed', 'checked_out')
               AND r.check_in BETWEEN DATE '2025-06-01' AND DATE '2025-06-15') AS BIGINT) AS bookings_mtd,
       CAST(coalesce((SELECT sum(net_amount) FROM reservations r
                      WHERE r.property_id = h.id AND r.status IN ('confirmed', 'checked_out')
                        AND r.check_in > DATE '2025-06-15' AND r.check_in <= DATE '2025-07-15'), 0) AS DECIMAL(28, 2)) AS revenue_next_30,
       CAST((SELECT count(*) FROM reservations r
             WHERE r.property_id = h.id AND r.status IN ('confirmed', 'checked_out')
               AND r.check_in > DATE '2025-06-15' AND r.check_in <= DATE '2025-07-15') AS BIGINT) AS bookings_next_30
FROM hotels h
WHERE h.active IS TRUE
