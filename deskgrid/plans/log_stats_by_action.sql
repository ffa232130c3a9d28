-- Distinct 2024 audit events per action.
WITH ev AS (
    SELECT DISTINCT log_id, NULLIF(action, '') AS action, user_id, "timestamp"
    FROM system_logs
    WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
)
SELECT action, CAST(COUNT(*) AS BIGINT) AS action_count, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS unique_users,
       timezone('UTC', MIN("timestamp")) AS first_occurrence, timezone('UTC', MAX("timestamp")) AS last_occurrence
FROM ev GROUP BY action
