-- Manual expenses per property and month, one column per allowed category.
SELECT property_id, CAST(date_trunc('month', month) AS DATE) AS month,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'cleaning'), 0) AS DECIMAL(12, 2)) AS cleaning,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'linen'), 0) AS DECIMAL(12, 2)) AS linen,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'maintenance'), 0) AS DECIMAL(12, 2)) AS maintenance,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'utilities'), 0) AS DECIMAL(12, 2)) AS utilities,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'other'), 0) AS DECIMAL(12, 2)) AS other
FROM expenses
GROUP BY property_id, CAST(date_trunc('month', month) AS DATE)
