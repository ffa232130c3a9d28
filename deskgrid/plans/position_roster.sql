-- Assignment rows whose position, employee and department exist.
SELECT a.position_id, a.employee_id, NULLIF(e.name, '') AS name, NULLIF(e.email, '') AS email,
       NULLIF(e.phone_number, '') AS phone_number, NULLIF(d.department_name, '') AS department_name
FROM assignments a JOIN positions p USING (position_id) JOIN employees e USING (employee_id) JOIN departments d USING (department_id)
