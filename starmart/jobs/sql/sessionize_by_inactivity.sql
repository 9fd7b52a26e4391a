WITH r AS (
  SELECT userId, ts, page, sessionId,
         lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev_ts
  FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS seq
  FROM r
)
SELECT userId AS user_id, CAST(seq AS INTEGER) AS session_seq, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS source_sessions
FROM s GROUP BY 1, 2
