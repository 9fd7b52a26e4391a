SELECT * FROM songs_staging
