SELECT l.ts, l.userId, l.level, l.sessionId, l.location, l.userAgent, l.song, l.artist,
       s.song_id, s.artist_id, s.title, s.artist_name
FROM logs_staging l JOIN songs_staging s ON l.song = s.title AND l.artist = s.artist_name
WHERE l.page = 'NextSong'
