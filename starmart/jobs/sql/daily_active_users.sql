SELECT CAST(ts AS DATE) AS activity_date, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE page = 'NextSong') AS players, count(*) AS events
FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1
