-- late_rating_report
WITH film_t AS (SELECT path, line, CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, '::'), 1, len(string_split(line, '::')) - coalesce(list_position(list_reverse(list_transform(string_split(line, '::'), lambda x: x <> '')), true), len(string_split(line, '::')) + 1) + 1) END AS f FROM film_lines),
movies AS (SELECT path, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id, f[2] AS title, f[3] AS genres, CASE WHEN f[3] = '' THEN [''] ELSE list_slice(string_split(f[3], '|'), 1, len(string_split(f[3], '|')) - coalesce(list_position(list_reverse(list_transform(string_split(f[3], '|'), lambda x: x <> '')), true), len(string_split(f[3], '|')) + 1) + 1) END AS genre_list
           FROM film_t WHERE len(f) = 3 AND CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL),
ratings_p AS (SELECT path, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id, CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS rating,
                     CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS secs FROM film_t WHERE len(f) = 4),
ratings AS (SELECT path, user_id, movie_id, rating, to_timestamp(secs) AS rated_at FROM ratings_p
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND secs IS NOT NULL
              AND abs(secs) <= 253402300799),
rf AS (SELECT *, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^ratings-([0-9]{4})-([0-9]{2})-', 1) AS fy,
                                  regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^ratings-([0-9]{4})-([0-9]{2})-', 2) AS fm
                           FROM ratings WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^ratings-[0-9]{4}-[0-9]{2}-'))
SELECT path, count(*) AS ratings,
       count(*) FILTER (WHERE date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) < make_date(CAST(fy AS INTEGER), CAST(fm AS INTEGER), 1)) AS late,
       min(rated_at) AS earliest
FROM rf GROUP BY path
