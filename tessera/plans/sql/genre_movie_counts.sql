-- genre_movie_counts
WITH film_t AS (SELECT CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, '::'), 1, len(string_split(line, '::')) - coalesce(list_position(list_reverse(list_transform(string_split(line, '::'), lambda x: x <> '')), true), len(string_split(line, '::')) + 1) + 1) END AS f FROM film_lines),
g AS (SELECT unnest(CASE WHEN f[3] = '' THEN [''] ELSE list_slice(string_split(f[3], '|'), 1, len(string_split(f[3], '|')) - coalesce(list_position(list_reverse(list_transform(string_split(f[3], '|'), lambda x: x <> '')), true), len(string_split(f[3], '|')) + 1) + 1) END) AS genre FROM film_t WHERE len(f) = 3)
SELECT genre, count(*) AS movies FROM g GROUP BY genre
