WITH r AS (
  SELECT CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date, CAST(ts AS DATE) AS event_date
  FROM logs_parsed WHERE load_status = 'loaded' AND ts IS NOT NULL
)
SELECT file_date, event_date, CAST(file_date - event_date AS INTEGER) AS delay_days, count(*) AS late_lines
FROM r WHERE event_date < file_date GROUP BY 1, 2
