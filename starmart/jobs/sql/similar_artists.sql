WITH l AS (SELECT DISTINCT artist_id, user_id FROM fact WHERE artist_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT artist_id, count(*) AS size FROM l GROUP BY 1),
o AS (
  SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_listeners
  FROM l a JOIN l b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY 1, 2 HAVING count(*) >= 3),
s AS (
  SELECT o.*, shared_listeners / (x.size + y.size - shared_listeners)::DOUBLE AS similarity
  FROM o JOIN n x ON x.artist_id = o.artist_id JOIN n y ON y.artist_id = o.similar_artist_id)
SELECT artist_id, rank::INT AS rank, similar_artist_id, shared_listeners, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id) AS rank FROM s) r WHERE rank <= 10
