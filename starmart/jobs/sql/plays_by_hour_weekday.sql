SELECT t.weekday, t.hour, count(*) AS plays, count(DISTINCT f.user_id) AS users
FROM fact f JOIN time t ON f.start_time = t.start_time GROUP BY 1, 2
