-- Every violation of the stored schema's rules over the conformed tables, one row per (table, rule, key).
WITH
emp AS (SELECT employee_id, NULLIF(name, '') AS name, NULLIF(email, '') AS email, NULLIF(phone_number, '') AS phone_number, is_locked FROM employees),
dep AS (SELECT department_id, NULLIF(department_name, '') AS department_name FROM departments),
pos AS (SELECT position_id, NULLIF(position_name, '') AS position_name FROM positions),
rm AS (SELECT room_id, NULLIF(room_name, '') AS room_name, is_disabled FROM rooms),
am AS (SELECT room_id, NULLIF(amenity_name, '') AS amenity_name FROM room_amenities),
bk AS (SELECT booking_id, employee_id, room_id, NULLIF(booking_status, '') AS booking_status, NULLIF(cancellation_reason, '') AS cancellation_reason FROM bookings),
ap AS (SELECT booking_id, approved_by,
              CASE NULLIF(approval_status, '') WHEN 'Pending' THEN 'Waiting for Approval' WHEN 'Rejected' THEN 'Not Approved' ELSE NULLIF(approval_status, '') END AS approval_status,
              NULLIF(approval_reason, '') AS approval_reason FROM booking_approvals),
ur AS (SELECT employee_id, request_time, NULLIF(approval_status, '') AS approval_status, NULLIF(approval_reason, '') AS approval_reason,
              CAST(employee_id AS VARCHAR) || '|' || COALESCE(strftime(timezone('UTC', request_time), '%Y-%m-%d %H:%M:%S'), '') AS k FROM unlock_requests),
lg AS (SELECT log_id, NULLIF(action, '') AS action, NULLIF(details, '') AS details FROM system_logs),
gr AS (SELECT permission_id, position_id, NULLIF(screen_name, '') AS screen_name, NULLIF(access_level, '') AS access_level FROM access_permissions),
asg AS (SELECT employee_id, department_id, position_id,
               COALESCE(CAST(employee_id AS VARCHAR), '') || '|' || COALESCE(CAST(department_id AS VARCHAR), '') || '|' || COALESCE(CAST(position_id AS VARCHAR), '') AS k
        FROM assignments),
v AS (
    SELECT 'employees' AS table_name, 'pk' AS rule, CAST(employee_id AS VARCHAR) AS key FROM emp GROUP BY employee_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'departments', 'pk', CAST(department_id AS VARCHAR) FROM dep GROUP BY department_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'positions', 'pk', CAST(position_id AS VARCHAR) FROM pos GROUP BY position_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'assignments', 'pk', k FROM asg GROUP BY employee_id, department_id, position_id, k HAVING COUNT(*) > 1
    UNION ALL SELECT 'rooms', 'pk', CAST(room_id AS VARCHAR) FROM rm GROUP BY room_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'room_amenities', 'pk', CAST(room_id AS VARCHAR) || '|' || COALESCE(amenity_name, '') FROM am GROUP BY room_id, amenity_name HAVING COUNT(*) > 1
    UNION ALL SELECT 'bookings', 'pk', CAST(booking_id AS VARCHAR) FROM bk GROUP BY booking_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'booking_approvals', 'pk', CAST(booking_id AS VARCHAR) FROM ap GROUP BY booking_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'room_access_log', 'pk', CAST(access_log_id AS VARCHAR) FROM room_access_log GROUP BY access_log_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'system_logs', 'pk', CAST(log_id AS VARCHAR) FROM lg GROUP BY log_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'unlock_requests', 'pk', k FROM ur GROUP BY employee_id, request_time, k HAVING COUNT(*) > 1
    UNION ALL SELECT 'access_permissions', 'pk', CAST(permission_id AS VARCHAR) FROM gr GROUP BY permission_id HAVING COUNT(*) > 1
    UNION ALL SELECT 'employees', 'unique:email', CAST(employee_id AS VARCHAR) FROM emp
        WHERE email IN (SELECT email FROM emp WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
    UNION ALL SELECT 'departments', 'unique:department_name', CAST(department_id AS VARCHAR) FROM dep
        WHERE department_name IN (SELECT department_name FROM dep WHERE department_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
    UNION ALL SELECT 'positions', 'unique:position_name', CAST(position_id AS VARCHAR) FROM pos
        WHERE position_name IN (SELECT position_name FROM pos WHERE position_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
    UNION ALL SELECT 'employees', 'check:is_locked', CAST(employee_id AS VARCHAR) FROM emp WHERE is_locked NOT IN (0, 1)
    UNION ALL SELECT 'rooms', 'check:is_disabled', CAST(room_id AS VARCHAR) FROM rm WHERE is_disabled NOT IN (0, 1)
    UNION ALL SELECT 'bookings', 'check:booking_status', CAST(booking_id AS VARCHAR) FROM bk
        WHERE booking_status NOT IN ('Pending', 'Approved', 'Rejected', 'Cancelled', 'Expired')
    UNION ALL SELECT 'booking_approvals', 'check:approval_status', CAST(booking_id AS VARCHAR) FROM ap
        WHERE approval_status NOT IN ('Waiting for Approval', 'Approved', 'Not Approved')
    UNION ALL SELECT 'access_permissions', 'check:access_level', CAST(permission_id AS VARCHAR) FROM gr
        WHERE access_level NOT IN ('Read', 'Write', 'Delete')
    UNION ALL SELECT 'assignments', 'fk:employee_id', k FROM asg WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM emp)
    UNION ALL SELECT 'assignments', 'fk:department_id', k FROM asg WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM dep)
    UNION ALL SELECT 'assignments', 'fk:position_id', k FROM asg WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM pos)
    UNION ALL SELECT 'bookings', 'fk:employee_id', CAST(booking_id AS VARCHAR) FROM bk WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM emp)
    UNION ALL SELECT 'bookings', 'fk:room_id', CAST(booking_id AS VARCHAR) FROM bk WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rm)
    UNION ALL SELECT 'booking_approvals', 'fk:booking_id', CAST(booking_id AS VARCHAR) FROM ap WHERE booking_id NOT IN (SELECT booking_id FROM bk)
    UNION ALL SELECT 'booking_approvals', 'fk:approved_by', CAST(booking_id AS VARCHAR) FROM ap WHERE approved_by IS NOT NULL AND approved_by NOT IN (SELECT employee_id FROM emp)
    UNION ALL SELECT 'room_amenities', 'fk:room_id', CAST(room_id AS VARCHAR) || '|' || COALESCE(amenity_name, '') FROM am WHERE room_id NOT IN (SELECT room_id FROM rm)
    UNION ALL SELECT 'room_access_log', 'fk:booking_id', CAST(access_log_id AS VARCHAR) FROM room_access_log WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bk)
    UNION ALL SELECT 'access_permissions', 'fk:position_id', CAST(permission_id AS VARCHAR) FROM gr WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM pos)
    UNION ALL SELECT 'employees', 'length:name', CAST(employee_id AS VARCHAR) FROM emp WHERE length(name) > 100
    UNION ALL SELECT 'employees', 'length:email', CAST(employee_id AS VARCHAR) FROM emp WHERE length(email) > 100
    UNION ALL SELECT 'employees', 'length:phone_number', CAST(employee_id AS VARCHAR) FROM emp WHERE length(phone_number) > 20
    UNION ALL SELECT 'departments', 'length:department_name', CAST(department_id AS VARCHAR) FROM dep WHERE length(department_name) > 100
    UNION ALL SELECT 'positions', 'length:position_name', CAST(position_id AS VARCHAR) FROM pos WHERE length(position_name) > 100
    UNION ALL SELECT 'rooms', 'length:room_name', CAST(room_id AS VARCHAR) FROM rm WHERE length(room_name) > 100
    UNION ALL SELECT 'room_amenities', 'length:amenity_name', CAST(room_id AS VARCHAR) || '|' || COALESCE(amenity_name, '') FROM am WHERE length(amenity_name) > 100
    UNION ALL SELECT 'bookings', 'length:booking_status', CAST(booking_id AS VARCHAR) FROM bk WHERE length(booking_status) > 20
    UNION ALL SELECT 'bookings', 'length:cancellation_reason', CAST(booking_id AS VARCHAR) FROM bk WHERE length(cancellation_reason) > 255
    UNION ALL SELECT 'booking_approvals', 'length:approval_status', CAST(booking_id AS VARCHAR) FROM ap WHERE length(approval_status) > 20
    UNION ALL SELECT 'booking_approvals', 'length:approval_reason', CAST(booking_id AS VARCHAR) FROM ap WHERE length(approval_reason) > 255
    UNION ALL SELECT 'system_logs', 'length:action', CAST(log_id AS VARCHAR) FROM lg WHERE length(action) > 100
    UNION ALL SELECT 'system_logs', 'length:details', CAST(log_id AS VARCHAR) FROM lg WHERE length(details) > 4000
    UNION ALL SELECT 'unlock_requests', 'length:approval_status', k FROM ur WHERE length(approval_status) > 20
    UNION ALL SELECT 'unlock_requests', 'length:approval_reason', k FROM ur WHERE length(approval_reason) > 255
    UNION ALL SELECT 'access_permissions', 'length:screen_name', CAST(permission_id AS VARCHAR) FROM gr WHERE length(screen_name) > 100
    UNION ALL SELECT 'access_permissions', 'length:access_level', CAST(permission_id AS VARCHAR) FROM gr WHERE length(access_level) > 10
)
SELECT DISTINCT table_name, rule, key FROM v
