SELECT userId AS user_id, sessionId AS session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       date_diff('millisecond', min(ts), max(ts)) / 1000.0 AS duration_seconds
FROM logs_staging WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY 1, 2
