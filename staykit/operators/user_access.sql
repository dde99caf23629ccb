-- Active properties each (exact, non-NULL) email reaches, admin if any of its rows is.
WITH reach AS (
    SELECT u.email, h.id AS property_id, h.name, h.location, h.currency, h.mgmt_fee_pct, a.is_admin
    FROM app_users u
    JOIN owner_access a ON a.user_id = u.id
    JOIN hotels h ON h.id = a.property_id
    WHERE h.active IS TRUE AND u.email IS NOT NULL
)
SELECT DISTINCT email, property_id, name, location, currency, mgmt_fee_pct,
       coalesce(bool_or(coalesce(is_admin, false)) OVER (PARTITION BY email), false) AS is_admin
FROM reach
