WITH p AS (SELECT * FROM logs_staging WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
u AS (SELECT userId AS user_id, arg_max(struct_pack(firstName, lastname), struct_pack(ts, level, firstName, lastname, gender)) AS a FROM p GROUP BY 1),
s AS (SELECT song_id, arg_min(struct_pack(title, year), struct_pack(title, year, duration)) AS t FROM songs GROUP BY 1),
r AS (SELECT * FROM songs_staging WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL),
n AS (SELECT artist_id, artist_name AS v, count(*) AS c FROM r GROUP BY 1, 2),
names AS (SELECT artist_id, arg_min(v, (-c, v)) AS name FROM n GROUP BY 1)
SELECT f.start_time, f.user_id, u.a.firstName AS first_name, u.a.lastname AS last_name, f.level, f.song_id,
       s.t.title AS title, s.t.year AS year, f.artist_id, names.name AS artist_name, f.session_id, f.location,
       CAST(hour(f.start_time) AS INTEGER) AS hour, CAST(dayofweek(f.start_time) AS VARCHAR) AS weekday
FROM fact f LEFT JOIN u USING (user_id) LEFT JOIN s USING (song_id) LEFT JOIN names USING (artist_id)
