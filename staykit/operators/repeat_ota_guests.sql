-- Guests (name with outer spaces removed) with two or more realised agency
-- stays through one channel, top 50 by stays, then most recent check-in.
SELECT trim(guest_name, ' ') AS guest, source, CAST(count(*) AS BIGINT) AS stays,
       max(check_in) AS last_stay,
       CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS total_spent,
       CAST(CAST(((CAST(coalesce(sum(net_amount), 0) * 100 AS HUGEINT)) * 15 + 50) // 100 AS DECIMAL(38, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(28, 2)) AS fee_paid
FROM reservations
WHERE status IN ('confirmed', 'checked_out') AND guest_name IS NOT NULL
  AND length(trim(guest_name, ' ')) > 1
  AND lower(coalesce(source, 'direct')) NOT IN ('direct', 'walk-in')
GROUP BY trim(guest_name, ' '), source
HAVING count(*) >= 2
ORDER BY stays DESC, last_stay DESC, guest, source
LIMIT 50
