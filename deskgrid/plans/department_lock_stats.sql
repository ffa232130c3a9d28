-- Staffed departments with distinct and locked employees and locks requested in 2024.
WITH staff AS (
    SELECT a.department_id, NULLIF(d.department_name, '') AS department_name, a.employee_id, e.is_locked
    FROM assignments a JOIN employees e USING (employee_id) JOIN departments d USING (department_id)
),
locks AS (
    SELECT s.department_id, COUNT(u.employee_id) AS total_locks
    FROM staff s LEFT JOIN unlock_requests u ON u.employee_id = s.employee_id
         AND u.request_time BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
    GROUP BY 1
),
people AS (
    SELECT department_id, department_name, COUNT(DISTINCT employee_id) AS total_employees,
           COUNT(DISTINCT CASE WHEN is_locked = 1 THEN employee_id END) AS locked_employees
    FROM staff GROUP BY 1, 2
)
SELECT p.department_id, p.department_name,
       CAST(p.total_employees AS BIGINT) AS total_employees, CAST(p.locked_employees AS BIGINT) AS locked_employees,
       CAST(l.total_locks AS BIGINT) AS total_locks,
       ((20000 * p.locked_employees + p.total_employees) // (2 * p.total_employees)) / 100.0 AS locked_rate,
       ((200 * l.total_locks + p.total_employees) // (2 * p.total_employees)) / 100.0 AS locks_per_employee
FROM people p JOIN locks l USING (department_id)
