-- Every property with its fee settings.
SELECT id, name, location, total_units, mgmt_fee_pct, cleaning_fee_per_turnover,
       linen_fee_per_turnover, active
FROM hotels
