-- Room utilisation for 2024 with each booking counted once and used at most once.
WITH counted AS (
    SELECT booking_id, room_id, start_time, end_time, NULLIF(booking_status, '') AS booking_status,
           EXISTS (SELECT 1 FROM room_access_log a WHERE a.booking_id = b.booking_id) AS used
    FROM bookings b
    WHERE start_time BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
),
per_room AS (
    SELECT room_id, COUNT(*) AS total_bookings, COUNT(*) FILTER (WHERE used) AS actual_uses,
           COUNT(*) FILTER (WHERE booking_status = 'Cancelled') AS cancelled_bookings,
           COALESCE(SUM((epoch_ms(end_time) - epoch_ms(start_time)) // 1000), 0) AS secs
    FROM counted GROUP BY room_id
)
SELECT r.room_id, NULLIF(r.room_name, '') AS room_name,
       CAST(COALESCE(p.total_bookings, 0) AS BIGINT) AS total_bookings,
       CAST(COALESCE(p.actual_uses, 0) AS BIGINT) AS actual_uses,
       CASE WHEN COALESCE(p.total_bookings, 0) > 0
            THEN ((20000 * p.actual_uses + p.total_bookings) // (2 * p.total_bookings)) / 100.0 END AS usage_rate,
       CAST(COALESCE(p.cancelled_bookings, 0) AS BIGINT) AS cancelled_bookings,
       CASE WHEN p.total_bookings IS NOT NULL
            THEN sign(p.secs) * ((abs(p.secs) * 200 + 3600) // 7200) / 100.0 END AS total_hours_booked
FROM rooms r LEFT JOIN per_room p USING (room_id)
