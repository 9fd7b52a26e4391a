WITH p AS (
  SELECT ts, EXISTS (SELECT 1 FROM songs_staging s WHERE s.title = l.song AND s.artist_name = l.artist) AS hit
  FROM logs_staging l WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT CAST(ts AS DATE) AS play_date, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM p GROUP BY 1
