-- Approved bookings starting on 2024-06-03 (UTC) by known employees.
SELECT b.room_id, b.booking_id, timezone('UTC', b.start_time) AS start_time, timezone('UTC', b.end_time) AS end_time,
       NULLIF(e.name, '') AS booked_by
FROM bookings b JOIN employees e USING (employee_id)
WHERE b.booking_status = 'Approved'
  AND b.start_time >= TIMESTAMPTZ '2024-06-03 00:00:00+00' AND b.start_time < TIMESTAMPTZ '2024-06-04 00:00:00+00'
