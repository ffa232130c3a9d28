-- Holders and grants per position, counted independently.
SELECT p.position_id, NULLIF(p.position_name, '') AS position_name,
       CAST((SELECT COUNT(*) FROM assignments a WHERE a.position_id = p.position_id) AS BIGINT) AS employee_count,
       CAST((SELECT COUNT(*) FROM access_permissions g WHERE g.position_id = p.position_id) AS BIGINT) AS permission_count
FROM positions p
