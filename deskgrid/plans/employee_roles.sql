-- Whether each employee holds a position named Admin or Manager.
SELECT e.employee_id,
       COALESCE(bool_or(p.position_name = 'Admin'), false) AS is_admin,
       COALESCE(bool_or(p.position_name = 'Manager'), false) AS is_manager
FROM employees e LEFT JOIN assignments a USING (employee_id) LEFT JOIN positions p ON p.position_id = a.position_id
GROUP BY e.employee_id
