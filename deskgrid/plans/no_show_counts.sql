-- No-shows ending strictly inside the 30 days before 2025, per employee.
SELECT e.employee_id,
       CAST((SELECT COUNT(*) FROM bookings b
             WHERE b.employee_id = e.employee_id AND b.booking_status = 'Approved'
               AND b.end_time > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
               AND b.end_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
               AND NOT EXISTS (SELECT 1 FROM room_access_log a WHERE a.booking_id = b.booking_id)) AS BIGINT) AS unused_count
FROM employees e
