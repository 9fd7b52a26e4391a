WITH u AS (
  SELECT userId, min(registration) AS r, epoch_ms(min(ts)) AS a,
         coalesce(epoch_ms(min(ts) FILTER (WHERE page = 'Cancellation Confirmation')), epoch_ms(max(ts))) AS b,
         count(*) FILTER (WHERE page = 'Cancellation Confirmation') > 0 AS cancels
  FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
d AS (SELECT floor((a - r) / 86400000) AS a, floor((b - r) / 86400000) AS b, cancels FROM u WHERE a >= r),
c AS (
  SELECT day, (SELECT count(*) FROM d WHERE day BETWEEN a AND b) AS at_risk,
         (SELECT count(*) FROM d WHERE cancels AND b = day) AS cancelled
  FROM (SELECT DISTINCT b AS day FROM d WHERE cancels))
SELECT CAST(day AS BIGINT) AS day, at_risk, cancelled,
       (SELECT product(1 - e.cancelled / e.at_risk) FROM c e WHERE e.day <= c.day) AS survival
FROM c
