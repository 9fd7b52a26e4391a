SELECT userId AS user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS listened_seconds,
       count(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs
FROM logs_staging WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1
