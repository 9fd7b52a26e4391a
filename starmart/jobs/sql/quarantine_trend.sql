WITH r AS (
  SELECT CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date, load_status, reason
  FROM logs_parsed WHERE load_status <> 'blank'
), t AS (SELECT file_date, count(*) AS lines FROM r GROUP BY 1)
SELECT r.file_date, r.reason, count(*) AS quarantined, t.lines, count(*) / t.lines AS share
FROM r JOIN t USING (file_date) WHERE r.load_status = 'quarantined' GROUP BY r.file_date, r.reason, t.lines
