WITH l AS (SELECT * FROM logs_parsed WHERE load_status = 'loaded' OR (load_status = 'quarantined' AND reason <> 'malformed')),
s AS (SELECT * FROM songs_parsed WHERE load_status = 'loaded' OR (load_status = 'quarantined' AND reason <> 'malformed'))
SELECT 'logs_staging' AS table_name, 'artist' AS column_name, count(*) FILTER (WHERE strlen(artist) > 256) AS over_width FROM l
UNION ALL SELECT 'logs_staging', 'auth', count(*) FILTER (WHERE strlen(auth) > 256) FROM l
UNION ALL SELECT 'logs_staging', 'firstName', count(*) FILTER (WHERE strlen(firstName) > 256) FROM l
UNION ALL SELECT 'logs_staging', 'gender', count(*) FILTER (WHERE strlen(gender) > 1) FROM l
UNION ALL SELECT 'logs_staging', 'lastname', count(*) FILTER (WHERE strlen(lastname) > 256) FROM l
UNION ALL SELECT 'logs_staging', 'level', count(*) FILTER (WHERE strlen(level) > 256) FROM l
UNION ALL SELECT 'logs_staging', 'location', count(*) FILTER (WHERE strlen(location) > 256) FROM l
UNION ALL SELECT 'logs_staging', 'method', count(*) FILTER (WHERE strlen(method) > 256) FROM l
UNION ALL SELECT 'logs_staging', 'page', count(*) FILTER (WHERE strlen(page) > 256) FROM l
UNION ALL SELECT 'logs_staging', 'song', count(*) FILTER (WHERE strlen(song) > 256) FROM l
UNION ALL SELECT 'logs_staging', 'userAgent', count(*) FILTER (WHERE strlen(userAgent) > 256) FROM l
UNION ALL SELECT 'songs_staging', 'artist_id', count(*) FILTER (WHERE strlen(artist_id) > 256) FROM s
UNION ALL SELECT 'songs_staging', 'artist_location', count(*) FILTER (WHERE strlen(artist_location) > 256) FROM s
UNION ALL SELECT 'songs_staging', 'artist_name', count(*) FILTER (WHERE strlen(artist_name) > 256) FROM s
UNION ALL SELECT 'songs_staging', 'song_id', count(*) FILTER (WHERE strlen(song_id) > 256) FROM s
UNION ALL SELECT 'songs_staging', 'title', count(*) FILTER (WHERE strlen(title) > 256) FROM s
