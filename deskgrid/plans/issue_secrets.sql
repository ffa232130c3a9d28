-- Repeatable secrets for bookings without one, under the key k-2025.
SELECT booking_id, upper(substr(sha256('k-2025:' || CAST(booking_id AS VARCHAR)), 1, 8)) AS secret_number
FROM bookings WHERE NULLIF(secret_number, '') IS NULL
