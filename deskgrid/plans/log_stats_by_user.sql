-- Distinct 2024 audit events per known employee.
WITH ev AS (
    SELECT DISTINCT log_id, NULLIF(action, '') AS action, user_id, "timestamp"
    FROM system_logs
    WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
)
SELECT ev.user_id, NULLIF(e.name, '') AS user_name, CAST(COUNT(*) AS BIGINT) AS action_count,
       CAST(COUNT(DISTINCT ev.action) AS BIGINT) AS unique_actions,
       timezone('UTC', MIN(ev."timestamp")) AS first_action, timezone('UTC', MAX(ev."timestamp")) AS last_action
FROM ev JOIN employees e ON e.employee_id = ev.user_id
GROUP BY ev.user_id, e.name
