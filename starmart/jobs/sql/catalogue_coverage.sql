WITH p AS (
  SELECT DISTINCT strftime(ts, '%Y-%m') AS month, song, artist FROM logs_staging
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT month, count(*) AS played_pairs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM songs_staging s WHERE s.title = p.song AND s.artist_name = p.artist)) AS catalogued_pairs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM songs_staging s WHERE s.title = p.song AND s.artist_name = p.artist)) / count(*) AS coverage
FROM p GROUP BY 1
