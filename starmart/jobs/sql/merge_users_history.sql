WITH r AS (
  SELECT userId AS user_id, ts, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev_level
  FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
), s AS (
  SELECT user_id, level, ts AS valid_from FROM r WHERE prev_level IS NULL OR prev_level <> level
)
SELECT user_id, level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, level) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, level) IS NULL AS is_current
FROM s
