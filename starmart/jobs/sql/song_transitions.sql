WITH e AS (SELECT DISTINCT * FROM logs_staging),
p AS (
  SELECT song, artist,
         lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist
  FROM e
  WHERE page = 'NextSong' AND userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL
    AND song IS NOT NULL AND artist IS NOT NULL
  WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, song COLLATE "C", artist COLLATE "C")
)
SELECT from_song, from_artist, song AS to_song, artist AS to_artist, count(*) AS transitions
FROM p WHERE from_song IS NOT NULL GROUP BY 1, 2, 3, 4
