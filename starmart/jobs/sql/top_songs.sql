WITH c AS (SELECT song_id, count(*) AS plays FROM fact GROUP BY 1),
t AS (SELECT song_id, min(title) AS title FROM songs GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, c.song_id, t.title, plays
FROM c LEFT JOIN t USING (song_id) ORDER BY plays DESC, song_id LIMIT 10
