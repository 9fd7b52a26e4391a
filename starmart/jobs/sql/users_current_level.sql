WITH p AS (SELECT * FROM logs_staging WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
l AS (SELECT userId, arg_max(struct_pack(firstName, lastname, gender, level, ts),
                             struct_pack(ts, level, firstName, lastname, gender)) AS a, count(*) AS plays
      FROM p GROUP BY 1)
SELECT userId AS user_id, a.firstName AS first_name, a.lastname AS last_name, a.gender, a.level,
       a.ts AS last_play_at, plays
FROM l
