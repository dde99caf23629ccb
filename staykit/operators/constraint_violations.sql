-- Every row breaking a declared unique, not-null, foreign-key or check rule
-- of the stores, one statement per rule.
SELECT 'hotels.id.unique' AS rule, CAST(id AS VARCHAR) AS row_id, CAST(id AS VARCHAR) AS value
FROM hotels WHERE id IN (SELECT id FROM hotels WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'hotels.external_id.unique' AS rule, CAST(id AS VARCHAR) AS row_id, CAST(external_id AS VARCHAR) AS value
FROM hotels WHERE external_id IN (SELECT external_id FROM hotels WHERE external_id IS NOT NULL GROUP BY external_id HAVING count(*) > 1)
UNION ALL
SELECT 'rooms.id.unique' AS rule, CAST(id AS VARCHAR) AS row_id, CAST(id AS VARCHAR) AS value
FROM rooms WHERE id IN (SELECT id FROM rooms WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'rooms.external_room_id.unique' AS rule, CAST(id AS VARCHAR) AS row_id, CAST(external_room_id AS VARCHAR) AS value
FROM rooms WHERE external_room_id IN (SELECT external_room_id FROM rooms WHERE external_room_id IS NOT NULL GROUP BY external_room_id HAVING count(*) > 1)
UNION ALL
SELECT 'reservations.id.unique' AS rule, CAST(id AS VARCHAR) AS row_id, CAST(id AS VARCHAR) AS value
FROM reservations WHERE id IN (SELECT id FROM reservations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'reservations.external_id.unique' AS rule, CAST(id AS VARCHAR) AS row_id, CAST(external_id AS VARCHAR) AS value
FROM reservations WHERE external_id IN (SELECT external_id FROM reservations WHERE external_id IS NOT NULL GROUP BY external_id HAVING count(*) > 1)
UNION ALL
SELECT 'expenses.id.unique' AS rule, CAST(id AS VARCHAR) AS row_id, CAST(id AS VARCHAR) AS value
FROM expenses WHERE id IN (SELECT id FROM expenses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'monthly_reports.id.unique' AS rule, CAST(id AS VARCHAR) AS row_id, CAST(id AS VARCHAR) AS value
FROM monthly_reports WHERE id IN (SELECT id FROM monthly_reports WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'owner_access.user_id.unique' AS rule, CAST(user_id AS VARCHAR) AS row_id, CAST(user_id AS VARCHAR) AS value
FROM owner_access WHERE user_id IN (SELECT user_id FROM owner_access WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'monthly_reports.property_id+month.unique', CAST(m.id AS VARCHAR), m.property_id || '|' || strftime(m.month, '%Y-%m-%d')
FROM monthly_reports m JOIN (SELECT property_id, month FROM monthly_reports
      WHERE property_id IS NOT NULL AND month IS NOT NULL GROUP BY property_id, month HAVING count(*) > 1) d
  ON d.property_id = m.property_id AND d.month = m.month
UNION ALL
SELECT 'hotels.id.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM hotels WHERE id IS NULL
UNION ALL
SELECT 'hotels.external_id.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM hotels WHERE external_id IS NULL
UNION ALL
SELECT 'rooms.id.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM rooms WHERE id IS NULL
UNION ALL
SELECT 'rooms.external_room_id.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM rooms WHERE external_room_id IS NULL
UNION ALL
SELECT 'reservations.id.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reservations WHERE id IS NULL
UNION ALL
SELECT 'reservations.external_id.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reservations WHERE external_id IS NULL
UNION ALL
SELECT 'expenses.id.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM expenses WHERE id IS NULL
UNION ALL
SELECT 'monthly_reports.id.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monthly_reports WHERE id IS NULL
UNION ALL
SELECT 'owner_access.user_id.not_null', CAST(user_id AS VARCHAR), CAST(NULL AS VARCHAR) FROM owner_access WHERE user_id IS NULL
UNION ALL
SELECT 'hotels.name.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM hotels WHERE name IS NULL
UNION ALL
SELECT 'hotels.owner_email.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM hotels WHERE owner_email IS NULL
UNION ALL
SELECT 'rooms.name.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM rooms WHERE name IS NULL
UNION ALL
SELECT 'reservations.check_in.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reservations WHERE check_in IS NULL
UNION ALL
SELECT 'reservations.check_out.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM reservations WHERE check_out IS NULL
UNION ALL
SELECT 'expenses.month.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM expenses WHERE month IS NULL
UNION ALL
SELECT 'expenses.category.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM expenses WHERE category IS NULL
UNION ALL
SELECT 'expenses.amount.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM expenses WHERE amount IS NULL
UNION ALL
SELECT 'monthly_reports.month.not_null', CAST(id AS VARCHAR), CAST(NULL AS VARCHAR) FROM monthly_reports WHERE month IS NULL
UNION ALL
SELECT 'rooms.property_id.foreign_key', CAST(id AS VARCHAR), CAST(property_id AS VARCHAR) FROM rooms
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels p WHERE p.id = rooms.property_id)
UNION ALL
SELECT 'reservations.property_id.foreign_key', CAST(id AS VARCHAR), CAST(property_id AS VARCHAR) FROM reservations
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels p WHERE p.id = reservations.property_id)
UNION ALL
SELECT 'expenses.property_id.foreign_key', CAST(id AS VARCHAR), CAST(property_id AS VARCHAR) FROM expenses
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels p WHERE p.id = expenses.property_id)
UNION ALL
SELECT 'monthly_reports.property_id.foreign_key', CAST(id AS VARCHAR), CAST(property_id AS VARCHAR) FROM monthly_reports
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels p WHERE p.id = monthly_reports.property_id)
UNION ALL
SELECT 'owner_access.property_id.foreign_key', CAST(user_id AS VARCHAR), CAST(property_id AS VARCHAR) FROM owner_access
WHERE property_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels p WHERE p.id = owner_access.property_id)
UNION ALL
SELECT 'reservations.unit_id.foreign_key', CAST(id AS VARCHAR), CAST(unit_id AS VARCHAR) FROM reservations
WHERE unit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms p WHERE p.id = reservations.unit_id)
UNION ALL
SELECT 'expenses.category.check', CAST(id AS VARCHAR), category FROM expenses
WHERE category IS NOT NULL AND category NOT IN ('cleaning', 'linen', 'maintenance', 'utilities', 'other')
