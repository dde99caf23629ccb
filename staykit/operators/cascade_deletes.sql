-- Rows removed (and unit references nulled) when every hotel and room whose
-- active flag is exactly false is deleted with its cascades.
WITH props AS (SELECT DISTINCT id FROM hotels WHERE active = false AND id IS NOT NULL),
units AS (
    SELECT id FROM rooms WHERE active = false AND id IS NOT NULL
    UNION
    SELECT id FROM rooms WHERE property_id IN (SELECT id FROM props) AND id IS NOT NULL
)
SELECT 'hotels' AS table_name, CAST(count(*) FILTER (WHERE id IN (SELECT id FROM props)) AS BIGINT) AS deleted,
       CAST(0 AS BIGINT) AS nulled FROM hotels
UNION ALL
SELECT 'rooms', CAST(count(*) FILTER (WHERE property_id IN (SELECT id FROM props) OR id IN (SELECT id FROM units)) AS BIGINT),
       CAST(0 AS BIGINT) FROM rooms
UNION ALL
SELECT 'reservations', CAST(count(*) FILTER (WHERE property_id IN (SELECT id FROM props)) AS BIGINT),
       CAST(count(*) FILTER (WHERE (property_id IS NULL OR property_id NOT IN (SELECT id FROM props))
                                AND unit_id IN (SELECT id FROM units)) AS BIGINT) FROM reservations
UNION ALL
SELECT 'expenses', CAST(count(*) FILTER (WHERE property_id IN (SELECT id FROM props)) AS BIGINT), CAST(0 AS BIGINT) FROM expenses
UNION ALL
SELECT 'monthly_reports', CAST(count(*) FILTER (WHERE property_id IN (SELECT id FROM props)) AS BIGINT), CAST(0 AS BIGINT) FROM monthly_reports
UNION ALL
SELECT 'owner_access', CAST(count(*) FILTER (WHERE property_id IN (SELECT id FROM props)) AS BIGINT), CAST(0 AS BIGINT) FROM owner_access
