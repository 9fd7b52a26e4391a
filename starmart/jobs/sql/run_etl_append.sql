SELECT 'songs_staging' AS table_name, 2 * count(*) AS row_count FROM songs_staging
UNION ALL SELECT 'logs_staging', 2 * count(*) FROM logs_staging
UNION ALL SELECT 'users', 2 * count(*) FROM users
UNION ALL SELECT 'songs', 2 * count(*) FROM songs
UNION ALL SELECT 'artists', 2 * count(*) FROM artists
UNION ALL SELECT 'time', 2 * count(*) FROM time
UNION ALL SELECT 'songplays', 5 * count(*) FROM fact
