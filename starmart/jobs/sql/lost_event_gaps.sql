WITH i AS (
  SELECT sessionId AS session_id, itemInSession AS item, min(ts) AS first_ts, max(ts) AS last_ts
  FROM logs_staging WHERE sessionId IS NOT NULL AND itemInSession >= 0 GROUP BY 1, 2),
p AS (
  SELECT *, lag(item) OVER w AS prev, lag(last_ts) OVER w AS after_ts FROM i WINDOW w AS (PARTITION BY session_id ORDER BY item))
SELECT session_id, coalesce(prev + 1, 0) AS missing_from, item - 1 AS missing_to,
       item - coalesce(prev + 1, 0) AS missing_events, after_ts, first_ts AS before_ts
FROM p WHERE item > coalesce(prev + 1, 0)
