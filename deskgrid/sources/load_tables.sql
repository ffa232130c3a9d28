-- Rows as stored per table.
SELECT 'employees' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM employees
UNION ALL SELECT 'departments', COUNT(*) FROM departments
UNION ALL SELECT 'positions', COUNT(*) FROM positions
UNION ALL SELECT 'assignments', COUNT(*) FROM assignments
UNION ALL SELECT 'rooms', COUNT(*) FROM rooms
UNION ALL SELECT 'room_amenities', COUNT(*) FROM room_amenities
UNION ALL SELECT 'bookings', COUNT(*) FROM bookings
UNION ALL SELECT 'booking_approvals', COUNT(*) FROM booking_approvals
UNION ALL SELECT 'room_access_log', COUNT(*) FROM room_access_log
UNION ALL SELECT 'system_logs', COUNT(*) FROM system_logs
UNION ALL SELECT 'unlock_requests', COUNT(*) FROM unlock_requests
UNION ALL SELECT 'access_permissions', COUNT(*) FROM access_permissions
