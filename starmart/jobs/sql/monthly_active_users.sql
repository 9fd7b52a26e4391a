SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users
FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1
