WITH r AS (SELECT DISTINCT * FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL),
w AS (
  SELECT DISTINCT CAST(date_trunc('week', ts) AS DATE) AS week_start FROM r
  WHERE date_trunc('week', ts) + INTERVAL 14 DAY <= (SELECT max(ts) FROM r)),
g AS (
  SELECT r.userId AS user_id, week_start, max(ts) AS last_ts,
         count(*) FILTER (WHERE page = 'NextSong' AND ts >= week_start - INTERVAL 7 DAY) AS plays_7d,
         count(*) FILTER (WHERE page = 'NextSong' AND ts >= week_start - INTERVAL 28 DAY) AS plays_28d,
         count(*) FILTER (WHERE page = 'Thumbs Down' AND ts >= week_start - INTERVAL 28 DAY) AS thumbs_down_28d,
         count(*) FILTER (WHERE page = 'Roll Advert' AND ts >= week_start - INTERVAL 28 DAY) AS adverts_28d,
         count(DISTINCT CAST(ts AS DATE)) FILTER (WHERE ts >= week_start - INTERVAL 28 DAY) AS active_days_28d
  FROM r JOIN w ON ts < week_start GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE page = 'Cancellation Confirmation') = 0)
SELECT g.*, (SELECT max(level) FROM r WHERE r.userId = g.user_id AND r.ts = g.last_ts) AS level,
       EXISTS (SELECT 1 FROM r WHERE r.userId = g.user_id AND page = 'Cancellation Confirmation'
               AND ts >= week_start AND ts < week_start + INTERVAL 14 DAY) AS cancelled
FROM g
