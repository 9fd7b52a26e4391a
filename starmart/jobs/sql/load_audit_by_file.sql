SELECT file_path, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE load_status = 'loaded') AS loaded,
       count(*) FILTER (WHERE load_status = 'blank') AS blank,
       count(*) FILTER (WHERE load_status = 'quarantined') AS quarantined,
       max(line_no) AS max_line_no
FROM logs_parsed GROUP BY file_path
