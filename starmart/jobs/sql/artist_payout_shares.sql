WITH m AS (
  SELECT title, artist_name, artist_id, count(*) OVER (PARTITION BY title, artist_name) AS artists
  FROM (SELECT DISTINCT title, artist_name, artist_id FROM songs_staging WHERE artist_id IS NOT NULL) d),
h AS (
  SELECT strftime(ts, '%Y-%m') AS month, userId, artist_id, sum(1.0::DOUBLE / artists) AS streams
  FROM (SELECT DISTINCT * FROM logs_staging WHERE page = 'NextSong' AND level = 'paid' AND userId IS NOT NULL AND ts IS NOT NULL) e
  JOIN m ON e.song = m.title AND e.artist = m.artist_name GROUP BY 1, 2, 3),
u AS (SELECT *, sum(streams) OVER (PARTITION BY month, userId) AS own, sum(streams) OVER (PARTITION BY month) AS pool FROM h)
SELECT month, artist_id, sum(streams) AS streams, sum(streams) / any_value(pool) AS pool_share,
       sum(streams / own) / (SELECT count(DISTINCT userId) FROM h WHERE h.month = u.month) AS user_share
FROM u GROUP BY month, artist_id
