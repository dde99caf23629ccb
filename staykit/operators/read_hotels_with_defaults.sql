-- The property store as stored (every declared column is present).
SELECT id, external_id, name, location, owner_name, owner_email, currency, mgmt_fee_pct, active,
       created_at, total_units, cleaning_fee_per_turnover, linen_fee_per_turnover
FROM hotels
