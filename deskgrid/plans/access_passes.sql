-- Pass payloads of Approved bookings with a secret.
SELECT booking_id, '{"bookingId":' || CAST(booking_id AS VARCHAR) || ',"secretNumber":"' || secret_number || '"}' AS payload
FROM bookings WHERE booking_status = 'Approved' AND NULLIF(secret_number, '') IS NOT NULL
