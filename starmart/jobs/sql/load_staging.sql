SELECT 'logs_staging' AS table_name, (SELECT count(*) FROM logs_staging) AS row_count,
       (SELECT count(*) FROM logs_parsed WHERE load_status = 'quarantined') AS quarantined
UNION ALL
SELECT 'songs_staging', (SELECT count(*) FROM songs_staging),
       (SELECT count(*) FROM songs_parsed WHERE load_status = 'quarantined')
