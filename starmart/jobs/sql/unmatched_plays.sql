SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS users
FROM logs_staging l
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM songs_staging s WHERE s.title = l.song AND s.artist_name = l.artist)
GROUP BY 1, 2
