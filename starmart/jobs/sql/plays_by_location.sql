SELECT location, count(*) AS plays, count(DISTINCT user_id) AS users FROM fact GROUP BY 1
