WITH e AS (
  SELECT DISTINCT * FROM logs_staging WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
played AS (
  SELECT song, artist,
         (SELECT min(n.ts) FROM p n WHERE n.userId = p.userId AND n.sessionId = p.sessionId AND n.ts > p.ts) AS next_ts, ts, length
  FROM p),
reacted AS (
  SELECT r.page, p.song, p.artist,
         row_number() OVER (PARTITION BY r.rid ORDER BY p.ts DESC, p.itemInSession DESC NULLS LAST, p.song DESC NULLS LAST, p.artist DESC NULLS LAST) AS nth
  FROM (SELECT *, row_number() OVER () AS rid FROM e WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')) r
  JOIN p ON p.userId = r.userId AND p.sessionId = r.sessionId AND p.ts <= r.ts)
SELECT song, artist, sum(play)::BIGINT AS plays, sum(skip)::BIGINT AS skips, sum(up)::BIGINT AS thumbs_up,
       sum(down)::BIGINT AS thumbs_down, sum(added)::BIGINT AS playlist_adds
FROM (
  SELECT song, artist, 1 AS play, coalesce(date_diff('millisecond', ts, next_ts) / 1000.0 < length, false)::INT AS skip, 0 AS up, 0 AS down, 0 AS added FROM played
  UNION ALL
  SELECT song, artist, 0, 0, (page = 'Thumbs Up')::INT, (page = 'Thumbs Down')::INT, (page = 'Add to Playlist')::INT FROM reacted WHERE nth = 1) u
GROUP BY song, artist
