SELECT user_id, song_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM fact GROUP BY 1, 2 HAVING count(*) >= 2
