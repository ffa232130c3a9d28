-- Approved bookings per room and UTC start day of June 2024, join-then-count shape.
WITH days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) AS t(d)
),
checkins AS (SELECT DISTINCT booking_id, access_log_id FROM room_access_log WHERE booking_id IS NOT NULL),
per_day AS (
    SELECT b.room_id, CAST(timezone('UTC', b.start_time) AS DATE) AS date_day,
           COUNT(*) AS total_bookings, COUNT(k.access_log_id) AS actual_uses
    FROM bookings b LEFT JOIN checkins k USING (booking_id)
    WHERE b.booking_status = 'Approved' AND b.room_id IS NOT NULL
      AND b.start_time >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND b.start_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    GROUP BY 1, 2
)
SELECT r.room_id, d.date_day,
       CAST(COALESCE(p.total_bookings, 0) AS BIGINT) AS total_bookings,
       CAST(COALESCE(p.actual_uses, 0) AS BIGINT) AS actual_uses,
       CASE WHEN COALESCE(p.total_bookings, 0) > 0
            THEN ((20000 * p.actual_uses + p.total_bookings) // (2 * p.total_bookings)) / 100.0 END AS usage_rate
FROM rooms r CROSS JOIN days d
LEFT JOIN per_day p ON p.room_id = r.room_id AND p.date_day = d.date_day
