-- code_price_summary
WITH cat_t AS (SELECT path, line, CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, '|'), 1, len(string_split(line, '|')) - coalesce(list_position(list_reverse(list_transform(string_split(line, '|'), lambda x: x <> '')), true), len(string_split(line, '|')) + 1) + 1) END AS f, contains(regexp_extract(path, '([^/]*)$', 1), 'relation_a') AS is_product
          FROM catalog_lines),
products AS (SELECT path, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS price, f[3] AS code FROM cat_t
             WHERE is_product AND len(f) >= 3 AND CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END IS NOT NULL),
codes AS (SELECT path, f[1] AS code, f[2] AS description FROM cat_t WHERE NOT is_product AND len(f) >= 2),
best AS (SELECT code, max(description) AS description FROM codes GROUP BY code)
SELECT p.code, coalesce(max(b.description), '') AS description, count(*) AS products, CAST(sum(p.price) AS BIGINT) AS total_price
FROM products p LEFT JOIN best b ON p.code = b.code GROUP BY p.code
