WITH r AS (SELECT * FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userId, min(ts) AS cancelled_at FROM r WHERE page = 'Cancellation Confirmation' GROUP BY 1)
SELECT c.userId AS user_id, c.cancelled_at,
       (SELECT max(level) FROM r WHERE r.userId = c.userId AND r.page = 'Cancellation Confirmation' AND r.ts = c.cancelled_at) AS level,
       (SELECT min(ts) FROM r WHERE r.userId = c.userId) AS first_seen,
       (SELECT count(*) FROM r WHERE r.userId = c.userId AND r.page = 'NextSong' AND r.ts < c.cancelled_at) AS plays_before
FROM c
