-- Page counts for the 2024 search, unknown users included, 10 rows per page.
SELECT CAST(1 AS INTEGER) AS current_page, CAST(10 AS INTEGER) AS page_size,
       CAST(COUNT(DISTINCT log_id) AS BIGINT) AS total_count,
       CAST((COUNT(DISTINCT log_id) + 9) // 10 AS BIGINT) AS total_pages
FROM system_logs
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
