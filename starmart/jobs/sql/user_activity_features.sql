WITH e AS (SELECT DISTINCT * FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL)
SELECT userId AS user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds,
       count(*) FILTER (WHERE page = 'Add Friend') AS friend_adds,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       count(*) FILTER (WHERE status >= 400) AS errors,
       count(DISTINCT sessionId) AS sessions, count(DISTINCT CAST(ts AS DATE)) AS active_days,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share,
       bool_or(coalesce(page = 'Cancellation Confirmation', false)) AS churned
FROM e GROUP BY 1
