-- Dense ids from 1 over distinct events by time (NULL last), then log_id.
WITH ev AS (SELECT DISTINCT log_id, "timestamp" FROM system_logs)
SELECT log_id, CAST(ROW_NUMBER() OVER (ORDER BY "timestamp" ASC NULLS LAST, log_id) AS BIGINT) AS new_id
FROM ev
