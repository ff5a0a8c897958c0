-- load_points
WITH pts_t AS (SELECT path, list_filter(string_split_regex(line, '[ 	]+'), lambda x: x <> '') AS f FROM point_lines),
pts_p AS (SELECT path, CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS x, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS y, len(f) AS n FROM pts_t),
points AS (SELECT path, x, y FROM pts_p WHERE n >= 2 AND (x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)) AND (y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y)))
SELECT path, x, y FROM points
