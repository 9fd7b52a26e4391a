-- Every catalogue file with its staging columns and load outcome (DuckDB).
-- The same rules as the Spark parser, written for DuckDB as an independent check.
SELECT file_path, landed_at, body,
    CASE WHEN (TRY_CAST(regexp_extract(t0, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(regexp_extract(t0, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS INTEGER) END AS num_songs,
    t1 AS artist_id,
    TRY_CAST(regexp_extract(t2, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS artist_latitude,
    TRY_CAST(regexp_extract(t3, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS artist_longitude,
    t4 AS artist_location,
    t5 AS artist_name,
    t6 AS song_id,
    t7 AS title,
    TRY_CAST(regexp_extract(t8, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS duration,
    CASE WHEN (TRY_CAST(regexp_extract(t9, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(regexp_extract(t9, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS INTEGER) END AS year,
    CASE WHEN is_blank THEN 'blank'
         WHEN NOT is_object OR reason IS NOT NULL THEN 'quarantined'
         ELSE 'loaded' END AS load_status,
    CASE WHEN is_blank THEN NULL WHEN NOT is_object THEN 'malformed' ELSE reason END AS reason,
    CASE WHEN is_blank OR NOT is_object THEN NULL ELSE column_name END AS column_name
FROM (
  SELECT *,
    coalesce(CASE WHEN regexp_matches(t0, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t0, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END, CASE WHEN strlen(t1) > 256 THEN 'too_long' END, CASE WHEN regexp_matches(t2, '\S') AND TRY_CAST(regexp_extract(t2, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END, CASE WHEN regexp_matches(t3, '\S') AND TRY_CAST(regexp_extract(t3, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END, CASE WHEN strlen(t4) > 256 THEN 'too_long' END, CASE WHEN strlen(t5) > 256 THEN 'too_long' END, CASE WHEN strlen(t6) > 256 THEN 'too_long' END, CASE WHEN strlen(t7) > 256 THEN 'too_long' END, CASE WHEN regexp_matches(t8, '\S') AND TRY_CAST(regexp_extract(t8, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END, CASE WHEN regexp_matches(t9, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t9, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END) AS reason,
    CASE WHEN CASE WHEN regexp_matches(t0, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t0, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END IS NOT NULL THEN 'num_songs' WHEN CASE WHEN strlen(t1) > 256 THEN 'too_long' END IS NOT NULL THEN 'artist_id' WHEN CASE WHEN regexp_matches(t2, '\S') AND TRY_CAST(regexp_extract(t2, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END IS NOT NULL THEN 'artist_latitude' WHEN CASE WHEN regexp_matches(t3, '\S') AND TRY_CAST(regexp_extract(t3, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END IS NOT NULL THEN 'artist_longitude' WHEN CASE WHEN strlen(t4) > 256 THEN 'too_long' END IS NOT NULL THEN 'artist_location' WHEN CASE WHEN strlen(t5) > 256 THEN 'too_long' END IS NOT NULL THEN 'artist_name' WHEN CASE WHEN strlen(t6) > 256 THEN 'too_long' END IS NOT NULL THEN 'song_id' WHEN CASE WHEN strlen(t7) > 256 THEN 'too_long' END IS NOT NULL THEN 'title' WHEN CASE WHEN regexp_matches(t8, '\S') AND TRY_CAST(regexp_extract(t8, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END IS NOT NULL THEN 'duration' WHEN CASE WHEN regexp_matches(t9, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t9, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END IS NOT NULL THEN 'year' END AS column_name
  FROM (
    SELECT *,
    CASE WHEN is_object THEN json_extract_string(body, '$."num_songs"') END AS t0,
    CASE WHEN is_object THEN json_extract_string(body, '$."artist_id"') END AS t1,
    CASE WHEN is_object THEN json_extract_string(body, '$."artist_latitude"') END AS t2,
    CASE WHEN is_object THEN json_extract_string(body, '$."artist_longitude"') END AS t3,
    CASE WHEN is_object THEN json_extract_string(body, '$."artist_location"') END AS t4,
    CASE WHEN is_object THEN json_extract_string(body, '$."artist_name"') END AS t5,
    CASE WHEN is_object THEN json_extract_string(body, '$."song_id"') END AS t6,
    CASE WHEN is_object THEN json_extract_string(body, '$."title"') END AS t7,
    CASE WHEN is_object THEN json_extract_string(body, '$."duration"') END AS t8,
    CASE WHEN is_object THEN json_extract_string(body, '$."year"') END AS t9
    FROM (
      SELECT *,
        coalesce(regexp_matches(body, '^\s*$'), false) AS is_blank,
        coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT', false) AS is_object
      FROM song_files
    ) r
  ) x
) y
