-- Bookings of every status checking in from 2025-03-15 to 2025-08-15.
SELECT id, property_id, check_in, check_out, source, status, guest_name, net_amount,
       ota_commission, nights
FROM reservations
WHERE check_in BETWEEN DATE '2025-03-15' AND DATE '2025-08-15'
