SELECT * FROM logs_staging WHERE page = 'NextSong'
