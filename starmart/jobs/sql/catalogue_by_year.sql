SELECT year, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists, avg(duration) AS mean_duration
FROM songs GROUP BY 1
