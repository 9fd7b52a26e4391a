SELECT CAST(ts AS DATE) AS event_date, page, status, count(*) AS events, count(DISTINCT userId) AS users
FROM logs_staging WHERE ts IS NOT NULL AND status >= 400 GROUP BY 1, 2, 3
