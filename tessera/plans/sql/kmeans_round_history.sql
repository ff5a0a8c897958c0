-- kmeans_round_history
WITH pts_t AS (SELECT path, list_filter(string_split_regex(line, '[ 	]+'), lambda x: x <> '') AS f FROM point_lines),
pts_p AS (SELECT path, CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS x, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS y, len(f) AS n FROM pts_t),
points AS (SELECT path, x, y FROM pts_p WHERE n >= 2 AND (x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)) AND (y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y))),
pp AS (SELECT row_number() OVER () AS pid, x, y FROM points),
c0 AS (SELECT * FROM (VALUES (0, 0.5, 0.5), (1, 0.5, 0.5)) AS t(cluster, cx, cy)),
a1 AS (SELECT pid, x, y, arg_min(c.cluster, (sqrt((x - c.cx) ^ 2 + (y - c.cy) ^ 2), -c.cluster)) AS cluster
            FROM pp CROSS JOIN c0 c GROUP BY pid, x, y),
m1 AS (SELECT cluster, avg(x) AS x, avg(y) AS y, count(*) AS size FROM a1 GROUP BY cluster),
c1 AS (SELECT p.cluster, CAST(CAST(coalesce(m.x, p.cx) AS FLOAT) AS DOUBLE) AS cx,
                         CAST(CAST(coalesce(m.y, p.cy) AS FLOAT) AS DOUBLE) AS cy
            FROM c0 p LEFT JOIN m1 m ON p.cluster = m.cluster),
a2 AS (SELECT pid, x, y, arg_min(c.cluster, (sqrt((x - c.cx) ^ 2 + (y - c.cy) ^ 2), -c.cluster)) AS cluster
            FROM pp CROSS JOIN c1 c GROUP BY pid, x, y),
m2 AS (SELECT cluster, avg(x) AS x, avg(y) AS y, count(*) AS size FROM a2 GROUP BY cluster),
c2 AS (SELECT p.cluster, CAST(CAST(coalesce(m.x, p.cx) AS FLOAT) AS DOUBLE) AS cx,
                         CAST(CAST(coalesce(m.y, p.cy) AS FLOAT) AS DOUBLE) AS cy
            FROM c1 p LEFT JOIN m2 m ON p.cluster = m.cluster),
a3 AS (SELECT pid, x, y, arg_min(c.cluster, (sqrt((x - c.cx) ^ 2 + (y - c.cy) ^ 2), -c.cluster)) AS cluster
            FROM pp CROSS JOIN c2 c GROUP BY pid, x, y),
m3 AS (SELECT cluster, avg(x) AS x, avg(y) AS y, count(*) AS size FROM a3 GROUP BY cluster),
c3 AS (SELECT p.cluster, CAST(CAST(coalesce(m.x, p.cx) AS FLOAT) AS DOUBLE) AS cx,
                         CAST(CAST(coalesce(m.y, p.cy) AS FLOAT) AS DOUBLE) AS cy
            FROM c2 p LEFT JOIN m3 m ON p.cluster = m.cluster)
SELECT 1 AS round, CAST(cluster AS INTEGER) AS cluster, x, y, size FROM m1
UNION ALL SELECT 2, CAST(cluster AS INTEGER), x, y, size FROM m2
UNION ALL SELECT 3, CAST(cluster AS INTEGER), x, y, size FROM m3
