WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', ts) AS DATE) AS week
           FROM logs_staging WHERE userId IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users, s.cohort_size
FROM w JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2, 4
