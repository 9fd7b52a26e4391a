SELECT title, artist_name, list_sort(list_distinct(list(song_id))) AS song_ids, count(*) AS catalogue_rows
FROM songs_staging WHERE title IS NOT NULL AND artist_name IS NOT NULL AND song_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2
