-- Pending unlock requests of known employees, one row per assignment in a known department.
SELECT u.employee_id, NULLIF(e.name, '') AS employee_name, NULLIF(e.email, '') AS email,
       NULLIF(d.department_name, '') AS department_name, timezone('UTC', u.request_time) AS request_time,
       NULLIF(u.approval_reason, '') AS approval_reason
FROM unlock_requests u JOIN employees e USING (employee_id)
JOIN assignments a ON a.employee_id = u.employee_id JOIN departments d ON d.department_id = a.department_id
WHERE u.approval_status = 'Pending'
