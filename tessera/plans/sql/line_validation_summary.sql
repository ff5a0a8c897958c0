-- line_validation_summary
WITH emp_t AS (SELECT path, line, list_filter(string_split_regex(line, '[|]+'), lambda x: x <> '') AS f FROM payroll_lines),
emp_p AS (SELECT path, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p0, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p1, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p2, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p3,
                 len(f) AS n FROM emp_t),
emp AS (SELECT path, CASE WHEN regexp_full_match(p0, '[+-]?[0-9]+') THEN TRY_CAST(p0 AS BIGINT) END AS emp_id, p1 AS dept_id, CASE WHEN regexp_full_match(p2, '[+-]?[0-9]+') THEN TRY_CAST(p2 AS BIGINT) END AS salary, p3 AS emp_info
        FROM emp_p WHERE n >= 4 AND CASE WHEN regexp_full_match(p0, '[+-]?[0-9]+') THEN TRY_CAST(p0 AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(p2, '[+-]?[0-9]+') THEN TRY_CAST(p2 AS BIGINT) END IS NOT NULL),
cat_t AS (SELECT path, line, CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, '|'), 1, len(string_split(line, '|')) - coalesce(list_position(list_reverse(list_transform(string_split(line, '|'), lambda x: x <> '')), true), len(string_split(line, '|')) + 1) + 1) END AS f, contains(regexp_extract(path, '([^/]*)$', 1), 'relation_a') AS is_product
          FROM catalog_lines),
products AS (SELECT path, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS price, f[3] AS code FROM cat_t
             WHERE is_product AND len(f) >= 3 AND CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END IS NOT NULL),
codes AS (SELECT path, f[1] AS code, f[2] AS description FROM cat_t WHERE NOT is_product AND len(f) >= 2),
film_t AS (SELECT path, line, CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, '::'), 1, len(string_split(line, '::')) - coalesce(list_position(list_reverse(list_transform(string_split(line, '::'), lambda x: x <> '')), true), len(string_split(line, '::')) + 1) + 1) END AS f FROM film_lines),
movies AS (SELECT path, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id, f[2] AS title, f[3] AS genres, CASE WHEN f[3] = '' THEN [''] ELSE list_slice(string_split(f[3], '|'), 1, len(string_split(f[3], '|')) - coalesce(list_position(list_reverse(list_transform(string_split(f[3], '|'), lambda x: x <> '')), true), len(string_split(f[3], '|')) + 1) + 1) END AS genre_list
           FROM film_t WHERE len(f) = 3 AND CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL),
ratings_p AS (SELECT path, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id, CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS rating,
                     CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS secs FROM film_t WHERE len(f) = 4),
ratings AS (SELECT path, user_id, movie_id, rating, to_timestamp(secs) AS rated_at FROM ratings_p
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND secs IS NOT NULL
              AND abs(secs) <= 253402300799),
trip_t AS (SELECT path, line, CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, ','), 1, len(string_split(line, ',')) - coalesce(list_position(list_reverse(list_transform(string_split(line, ','), lambda x: x <> '')), true), len(string_split(line, ',')) + 1) + 1) END AS f FROM trip_lines),
trip_p AS (SELECT path, f[1] AS region, f[2] AS d, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS vehicles, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS trips, len(f) AS n
           FROM trip_t),
trip_d AS (SELECT *, CASE WHEN regexp_full_match(d, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})')
                       AND CAST(regexp_extract(d, '/([0-9]+)$', 1) AS INTEGER) >= 1
                  THEN try_strptime(printf('%04d-%02d-%02d', CAST(regexp_extract(d, '/([0-9]+)$', 1) AS INTEGER),
                                           CAST(regexp_extract(d, '^([0-9]+)', 1) AS INTEGER),
                                           CAST(regexp_extract(d, '^[0-9]+/([0-9]+)', 1) AS INTEGER)), '%Y-%m-%d')::DATE
                  END AS trip_date FROM trip_p),
trips AS (SELECT path, region, trip_date, vehicles, trips FROM trip_d
          WHERE n = 4 AND trip_date IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL),
vid_t AS (SELECT path, line, CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, '|'), 1, len(string_split(line, '|')) - coalesce(list_position(list_reverse(list_transform(string_split(line, '|'), lambda x: x <> '')), true), len(string_split(line, '|')) + 1) + 1) END AS f FROM video_lines),
videos AS (SELECT path, f[1] AS video_id, f[4] AS category, CASE WHEN regexp_full_match(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS rating FROM vid_t
           WHERE len(f) >= 7 AND CASE WHEN regexp_full_match(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END IS NOT NULL),
mat_t AS (SELECT path, list_filter(string_split_regex(line, '[ 	]+'), lambda x: x <> '') AS f FROM matrix_lines),
cells AS (SELECT path, CASE regexp_extract(path, '([^/]*)$', 1) WHEN 'matrix_a' THEN 'A' WHEN 'matrix_b' THEN 'B' END AS matrix,
                 CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS i, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS j, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS v FROM mat_t
          WHERE len(f) >= 3 AND CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END IS NOT NULL),
pts_t AS (SELECT path, list_filter(string_split_regex(line, '[ 	]+'), lambda x: x <> '') AS f FROM point_lines),
pts_p AS (SELECT path, CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS x, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS y, len(f) AS n FROM pts_t),
points AS (SELECT path, x, y FROM pts_p WHERE n >= 2 AND (x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)) AND (y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y))),
dig_t AS (SELECT path, regexp_replace(content, '\r(\n|$)', '\1', 'g') AS txt, regexp_extract(path, '([^/]*)$', 1) AS id,
                   regexp_extract(path, '(?:^|/)([^/]+)/[^/]*$', 1) AS folder FROM digit_files),
dig_p AS (SELECT id, CASE folder WHEN 'trainingDigits' THEN 'train' WHEN 'testDigits' THEN 'test' END AS role,
                 CASE WHEN regexp_full_match(split_part(split_part(id, '.', 1), '_', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(split_part(id, '.', 1), '_', 1) AS INTEGER) END AS label,
                 regexp_matches(txt, '^([0-9]{32}[^\n]*\n){31}[0-9]{32}') AS ok, txt FROM dig_t),
digits AS (SELECT id, role, label,
                  list_transform(string_split(regexp_replace(array_to_string(list_slice(string_split(txt, chr(10)), 1, 32),
                      chr(10)), '([0-9]{32})[^\n]*\n?', '\1', 'g'), ''), lambda c: CAST(c AS DOUBLE)) AS features
           FROM dig_p WHERE role IS NOT NULL AND label IS NOT NULL AND ok),
acc AS (
    SELECT 'payroll_lines' AS source, (SELECT count(*) FROM payroll_lines) AS total, (SELECT count(*) FROM emp) AS accepted
    UNION ALL SELECT 'catalog_lines', (SELECT count(*) FROM catalog_lines),
                     (SELECT count(*) FROM products) + (SELECT count(*) FROM codes)
    UNION ALL SELECT 'film_lines', (SELECT count(*) FROM film_lines),
                     (SELECT count(*) FROM movies) + (SELECT count(*) FROM ratings)
    UNION ALL SELECT 'trip_lines', (SELECT count(*) FROM trip_lines), (SELECT count(*) FROM trips)
    UNION ALL SELECT 'video_lines', (SELECT count(*) FROM video_lines), (SELECT count(*) FROM videos)
    UNION ALL SELECT 'matrix_lines', (SELECT count(*) FROM matrix_lines), (SELECT count(*) FROM cells)
    UNION ALL SELECT 'point_lines', (SELECT count(*) FROM point_lines), (SELECT count(*) FROM points)
    UNION ALL SELECT 'digit_files', (SELECT count(*) FROM digit_files), (SELECT count(*) FROM digits))
SELECT source, total, accepted, total - accepted AS rejected FROM acc
