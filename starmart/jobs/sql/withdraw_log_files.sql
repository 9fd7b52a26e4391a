WITH kept AS (
  SELECT p.* FROM logs_parsed p
  WHERE NOT EXISTS (SELECT 1 FROM event_lines e WHERE e.file_path = p.file_path AND e.line_no = p.line_no
                    AND e.landed_at >= TIMESTAMPTZ '2018-12-10 00:00:00+00' AND e.landed_at < TIMESTAMPTZ '2018-12-17 00:00:00+00')),
runs AS (SELECT true AS before, * FROM logs_parsed UNION ALL SELECT false, * FROM kept),
loaded AS (SELECT * FROM runs WHERE load_status = 'loaded'),
n AS (
  SELECT 'log_quarantine' AS table_name, before, count(*) AS n FROM runs WHERE load_status = 'quarantined' GROUP BY before
  UNION ALL SELECT 'logs_staging', before, count(*) FROM loaded GROUP BY before
  UNION ALL SELECT 'time', before, count(DISTINCT ts) FROM loaded GROUP BY before
  UNION ALL SELECT 'users', before, count(*) FROM (
    SELECT DISTINCT before, userId, firstName, lastname, gender, level FROM loaded WHERE page = 'NextSong' AND userId IS NOT NULL) GROUP BY before
  UNION ALL SELECT 'songplays', before, count(*) FROM loaded l JOIN songs_staging s ON l.song = s.title AND l.artist = s.artist_name
    WHERE l.page = 'NextSong' GROUP BY before
  UNION ALL SELECT 'songs_staging', b, count(*) FROM songs_staging, (VALUES (true), (false)) v(b) GROUP BY b
  UNION ALL SELECT 'songs', b, count(*) FROM songs, (VALUES (true), (false)) v(b) GROUP BY b
  UNION ALL SELECT 'artists', b, count(*) FROM artists, (VALUES (true), (false)) v(b) GROUP BY b)
SELECT table_name, coalesce(max(n) FILTER (WHERE before), 0) AS rows_before, coalesce(max(n) FILTER (WHERE NOT before), 0) AS rows_after
FROM n GROUP BY table_name
