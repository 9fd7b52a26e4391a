SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM fact GROUP BY 1
