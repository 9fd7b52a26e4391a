WITH r AS (SELECT * FROM songs_staging WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL),
n AS (SELECT artist_id, artist_name AS v, count(*) AS c FROM r GROUP BY 1, 2),
names AS (SELECT artist_id, arg_min(v, (-c, v)) AS name FROM n GROUP BY 1),
c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM fact GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, c.artist_id, names.name, plays, listeners
FROM c LEFT JOIN names USING (artist_id) ORDER BY plays DESC, artist_id LIMIT 10
