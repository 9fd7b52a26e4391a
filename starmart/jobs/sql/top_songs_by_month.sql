WITH c AS (SELECT strftime(start_time, '%Y-%m') AS month, song_id, count(*) AS plays FROM fact GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM c)
SELECT month, rank, song_id, plays FROM r WHERE rank <= 5
