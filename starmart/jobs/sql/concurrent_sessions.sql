WITH s AS (
  SELECT userId AS user_id, sessionId, min(ts) AS a, max(ts) AS b FROM logs_staging
  WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY 1, 2 HAVING min(ts) IS NOT NULL),
moments AS (SELECT user_id, a AS t FROM s UNION SELECT user_id, b FROM s),
spans AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS u FROM moments),
open_at AS (
  SELECT m.user_id, m.t, m.u, count(*) AS open, count(*) FILTER (WHERE s.a <= m.t AND s.b >= m.u) AS open_after
  FROM spans m JOIN s ON s.user_id = m.user_id AND m.t BETWEEN s.a AND s.b GROUP BY 1, 2, 3)
SELECT user_id, (SELECT count(*) FROM s WHERE s.user_id = o.user_id) AS sessions, max(open) AS peak_sessions,
       arg_max(t, (open, -epoch_ms(t))) AS peak_at,
       coalesce(sum(date_diff('millisecond', t, u)) FILTER (WHERE open_after >= 2), 0) / 1000.0 AS overlap_seconds
FROM open_at o GROUP BY user_id
