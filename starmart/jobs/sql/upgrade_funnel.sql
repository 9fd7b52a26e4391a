WITH u AS (
  SELECT CAST(ts AS DATE) AS event_date, userId,
         min(ts) FILTER (WHERE page = 'Upgrade') AS first_view,
         max(ts) FILTER (WHERE page = 'Submit Upgrade') AS last_submit
  FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL AND page IN ('Upgrade', 'Submit Upgrade')
  GROUP BY 1, 2
)
SELECT event_date, count(first_view) AS viewed, count(last_submit) AS submitted,
       count(*) FILTER (WHERE first_view <= last_submit) AS converted
FROM u GROUP BY 1
