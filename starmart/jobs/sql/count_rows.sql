SELECT 'songs_staging' AS table_name, count(*) AS row_count FROM songs_staging
UNION ALL SELECT 'logs_staging', count(*) FROM logs_staging
