-- Assignment rows per department.
SELECT d.department_id, NULLIF(d.department_name, '') AS department_name,
       CAST((SELECT COUNT(*) FROM assignments a WHERE a.department_id = d.department_id) AS BIGINT) AS employee_count
FROM departments d
