WITH u AS (
  SELECT song, artist, count(*) AS plays FROM logs_staging l
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM songs_staging s WHERE s.title = l.song AND s.artist_name = l.artist)
  GROUP BY 1, 2
), c AS (SELECT DISTINCT title, artist_name FROM songs_staging WHERE title IS NOT NULL AND artist_name IS NOT NULL)
SELECT DISTINCT u.song, u.artist, c.title, c.artist_name, u.plays
FROM u JOIN c
  ON lower(regexp_replace(u.song, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.title, '^\s+|\s+$', '', 'g'))
 AND lower(regexp_replace(u.artist, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.artist_name, '^\s+|\s+$', '', 'g'))
