-- Properties whose active flag is exactly true.
SELECT id, external_id, name, currency, mgmt_fee_pct, owner_name, owner_email, total_units
FROM hotels WHERE active IS TRUE
