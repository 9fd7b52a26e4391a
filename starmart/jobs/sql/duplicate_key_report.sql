SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count FROM users GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songs', song_id, count(*) FROM songs GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM time GROUP BY 2 HAVING count(*) > 1
