SELECT 'songs_staging' AS table_name, count(*) AS row_count FROM songs_staging
UNION ALL SELECT 'logs_staging', count(*) FROM logs_staging
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time
UNION ALL SELECT 'songplays', count(*) FROM fact
