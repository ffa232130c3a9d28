-- Distinct 2024 audit events per UTC day.
WITH ev AS (
    SELECT DISTINCT log_id, NULLIF(action, '') AS action, user_id, "timestamp"
    FROM system_logs
    WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS log_date, CAST(COUNT(*) AS BIGINT) AS action_count,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS unique_users, CAST(COUNT(DISTINCT action) AS BIGINT) AS unique_actions
FROM ev GROUP BY 1
