-- Every distinct log line with its staging columns and load outcome (DuckDB).
-- The same rules as the Spark parser, written for DuckDB as an independent check.
SELECT file_path, line_no, landed_at, line,
    t0 AS artist,
    t1 AS auth,
    t2 AS firstName,
    t3 AS gender,
    CASE WHEN (TRY_CAST(regexp_extract(t4, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(regexp_extract(t4, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS INTEGER) END AS itemInSession,
    t5 AS lastname,
    TRY_CAST(regexp_extract(t6, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS length,
    t7 AS level,
    t8 AS location,
    t9 AS method,
    t10 AS page,
    TRY_CAST(regexp_extract(t11, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS registration,
    CASE WHEN (TRY_CAST(regexp_extract(t12, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(regexp_extract(t12, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS INTEGER) END AS sessionId,
    t13 AS song,
    CASE WHEN (TRY_CAST(regexp_extract(t14, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(regexp_extract(t14, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS INTEGER) END AS status,
    CASE WHEN (TRY_CAST(regexp_extract(t15, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN make_timestamp(TRY_CAST(regexp_extract(t15, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 1000) END AS ts,
    t16 AS userAgent,
    CASE WHEN (TRY_CAST(regexp_extract(t17, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647) THEN CAST(TRY_CAST(regexp_extract(t17, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS INTEGER) END AS userId,
    CASE WHEN is_blank THEN 'blank'
         WHEN NOT is_object OR reason IS NOT NULL THEN 'quarantined'
         ELSE 'loaded' END AS load_status,
    CASE WHEN is_blank THEN NULL WHEN NOT is_object THEN 'malformed' ELSE reason END AS reason,
    CASE WHEN is_blank OR NOT is_object THEN NULL ELSE column_name END AS column_name
FROM (
  SELECT *,
    coalesce(CASE WHEN strlen(t0) > 256 THEN 'too_long' END, CASE WHEN strlen(t1) > 256 THEN 'too_long' END, CASE WHEN strlen(t2) > 256 THEN 'too_long' END, CASE WHEN strlen(t3) > 1 THEN 'too_long' END, CASE WHEN regexp_matches(t4, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t4, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END, CASE WHEN strlen(t5) > 256 THEN 'too_long' END, CASE WHEN regexp_matches(t6, '\S') AND TRY_CAST(regexp_extract(t6, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END, CASE WHEN strlen(t7) > 256 THEN 'too_long' END, CASE WHEN strlen(t8) > 256 THEN 'too_long' END, CASE WHEN strlen(t9) > 256 THEN 'too_long' END, CASE WHEN strlen(t10) > 256 THEN 'too_long' END, CASE WHEN regexp_matches(t11, '\S') AND TRY_CAST(regexp_extract(t11, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END, CASE WHEN regexp_matches(t12, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t12, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END, CASE WHEN strlen(t13) > 256 THEN 'too_long' END, CASE WHEN regexp_matches(t14, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t14, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END, CASE WHEN regexp_matches(t15, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t15, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999), false) THEN 'bad_value' END, CASE WHEN strlen(t16) > 256 THEN 'too_long' END, CASE WHEN regexp_matches(t17, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t17, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END) AS reason,
    CASE WHEN CASE WHEN strlen(t0) > 256 THEN 'too_long' END IS NOT NULL THEN 'artist' WHEN CASE WHEN strlen(t1) > 256 THEN 'too_long' END IS NOT NULL THEN 'auth' WHEN CASE WHEN strlen(t2) > 256 THEN 'too_long' END IS NOT NULL THEN 'firstName' WHEN CASE WHEN strlen(t3) > 1 THEN 'too_long' END IS NOT NULL THEN 'gender' WHEN CASE WHEN regexp_matches(t4, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t4, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END IS NOT NULL THEN 'itemInSession' WHEN CASE WHEN strlen(t5) > 256 THEN 'too_long' END IS NOT NULL THEN 'lastname' WHEN CASE WHEN regexp_matches(t6, '\S') AND TRY_CAST(regexp_extract(t6, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END IS NOT NULL THEN 'length' WHEN CASE WHEN strlen(t7) > 256 THEN 'too_long' END IS NOT NULL THEN 'level' WHEN CASE WHEN strlen(t8) > 256 THEN 'too_long' END IS NOT NULL THEN 'location' WHEN CASE WHEN strlen(t9) > 256 THEN 'too_long' END IS NOT NULL THEN 'method' WHEN CASE WHEN strlen(t10) > 256 THEN 'too_long' END IS NOT NULL THEN 'page' WHEN CASE WHEN regexp_matches(t11, '\S') AND TRY_CAST(regexp_extract(t11, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) IS NULL THEN 'bad_value' END IS NOT NULL THEN 'registration' WHEN CASE WHEN regexp_matches(t12, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t12, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END IS NOT NULL THEN 'sessionId' WHEN CASE WHEN strlen(t13) > 256 THEN 'too_long' END IS NOT NULL THEN 'song' WHEN CASE WHEN regexp_matches(t14, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t14, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END IS NOT NULL THEN 'status' WHEN CASE WHEN regexp_matches(t15, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t15, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999), false) THEN 'bad_value' END IS NOT NULL THEN 'ts' WHEN CASE WHEN strlen(t16) > 256 THEN 'too_long' END IS NOT NULL THEN 'userAgent' WHEN CASE WHEN regexp_matches(t17, '\S') AND NOT coalesce((TRY_CAST(regexp_extract(t17, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_value' END IS NOT NULL THEN 'userId' END AS column_name
  FROM (
    SELECT *,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 1)) END AS t0,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 2)) END AS t1,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 3)) END AS t2,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 4)) END AS t3,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 5)) END AS t4,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 6)) END AS t5,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 7)) END AS t6,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 8)) END AS t7,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 9)) END AS t8,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 10)) END AS t9,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 11)) END AS t10,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 12)) END AS t11,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 13)) END AS t12,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 14)) END AS t13,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 15)) END AS t14,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 16)) END AS t15,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 17)) END AS t16,
    CASE WHEN is_object THEN json_extract_string(line, (SELECT '$."' || regexp_extract(json_path, '^\$\[''(.*)''\]$', 1) || '"' FROM log_jsonpaths WHERE position = 18)) END AS t17
    FROM (
      SELECT *,
        coalesce(regexp_matches(line, '^\s*$'), false) AS is_blank,
        coalesce(json_valid(line) AND try(json_type(line)) = 'OBJECT', false) AS is_object
      FROM (SELECT DISTINCT file_path, line_no, landed_at, line FROM event_lines)
    ) r
  ) x
) y
