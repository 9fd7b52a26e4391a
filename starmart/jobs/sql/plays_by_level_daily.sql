SELECT CAST(start_time AS DATE) AS play_date, level, count(*) AS plays, count(DISTINCT user_id) AS users
FROM fact GROUP BY 1, 2
