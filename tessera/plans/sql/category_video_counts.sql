-- category_video_counts
WITH vid_t AS (SELECT CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, '|'), 1, len(string_split(line, '|')) - coalesce(list_position(list_reverse(list_transform(string_split(line, '|'), lambda x: x <> '')), true), len(string_split(line, '|')) + 1) + 1) END AS f FROM video_lines)
SELECT f[4] AS category, count(*) AS lines, count(DISTINCT f[1]) AS videos FROM vid_t WHERE len(f) >= 7 GROUP BY f[4]
