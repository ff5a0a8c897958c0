-- kmeans_single_round
WITH pts_t AS (SELECT path, list_filter(string_split_regex(line, '[ 	]+'), lambda x: x <> '') AS f FROM point_lines),
pts_p AS (SELECT path, CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS x, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS y, len(f) AS n FROM pts_t),
points AS (SELECT path, x, y FROM pts_p WHERE n >= 2 AND (x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)) AND (y IS NOT NULL AND NOT isnan(y) AND NOT isinf(y))),
c AS (SELECT * FROM (VALUES (0, 0.0, 0.0), (1, 50.0, 50.0), (2, 100.0, 100.0)) AS t(cluster, cx, cy)),
d AS (SELECT p.pid, p.x, p.y, c.cluster, sqrt((p.x - c.cx) ^ 2 + (p.y - c.cy) ^ 2) AS dist
          FROM (SELECT row_number() OVER () AS pid, x, y FROM points) p CROSS JOIN c),
a AS (SELECT pid, x, y, arg_min(cluster, (dist, -cluster)) AS cluster FROM d GROUP BY ALL),
m AS (SELECT cluster, avg(x) AS x, avg(y) AS y, count(*) AS size FROM (SELECT x, y, cluster FROM a) GROUP BY cluster)
SELECT CAST(c.cluster AS INTEGER) AS cluster, coalesce(m.x, c.cx) AS x, coalesce(m.y, c.cy) AS y, coalesce(m.size, 0) AS size
FROM c LEFT JOIN m ON c.cluster = m.cluster
