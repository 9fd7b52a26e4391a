WITH r AS (SELECT * FROM songs_staging WHERE artist_id IS NOT NULL),
n AS (SELECT artist_id, artist_name AS v, count(*) AS c FROM r WHERE artist_name IS NOT NULL GROUP BY 1, 2),
l AS (SELECT artist_id, artist_location AS v, count(*) AS c FROM r WHERE artist_location IS NOT NULL AND artist_location <> '' GROUP BY 1, 2),
la AS (SELECT artist_id, artist_latitude AS v, count(*) AS c FROM r WHERE artist_latitude IS NOT NULL GROUP BY 1, 2),
lo AS (SELECT artist_id, artist_longitude AS v, count(*) AS c FROM r WHERE artist_longitude IS NOT NULL GROUP BY 1, 2),
pick_n AS (SELECT artist_id, arg_min(v, (-c, v)) AS v FROM n GROUP BY 1),
pick_l AS (SELECT artist_id, arg_min(v, (-c, v)) AS v FROM l GROUP BY 1),
pick_la AS (SELECT artist_id, arg_min(v, (-c, v)) AS v FROM la GROUP BY 1),
pick_lo AS (SELECT artist_id, arg_min(v, (-c, v)) AS v FROM lo GROUP BY 1),
ids AS (SELECT artist_id, count(DISTINCT song_id) AS songs FROM r GROUP BY 1)
SELECT ids.artist_id, pick_n.v AS name, pick_l.v AS location, pick_la.v AS latitude, pick_lo.v AS longitude, ids.songs
FROM ids LEFT JOIN pick_n USING (artist_id) LEFT JOIN pick_l USING (artist_id)
LEFT JOIN pick_la USING (artist_id) LEFT JOIN pick_lo USING (artist_id)
