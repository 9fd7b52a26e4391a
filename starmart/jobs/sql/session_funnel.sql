WITH r AS (
  SELECT userId, ts, page, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts
  FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS seq
  FROM r
), x AS (
  SELECT userId, seq, min(ts) AS start,
         bool_or(coalesce(page = 'NextSong', false)) AS play,
         bool_or(coalesce(page = 'Thumbs Up', false)) AS up,
         bool_or(coalesce(page = 'Add to Playlist', false)) AS addp
  FROM s GROUP BY 1, 2
)
SELECT CAST(start AS DATE) AS session_date, count(*) AS sessions, count(*) FILTER (WHERE play) AS with_play,
       count(*) FILTER (WHERE up) AS with_thumbs_up, count(*) FILTER (WHERE addp) AS with_playlist_add
FROM x GROUP BY 1
