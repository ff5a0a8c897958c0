-- top_words
WITH words AS (SELECT unnest(CASE WHEN line = '' THEN [''] ELSE list_slice(string_split(line, ' '), 1, len(string_split(line, ' ')) - coalesce(list_position(list_reverse(list_transform(string_split(line, ' '), lambda x: x <> '')), true), len(string_split(line, ' ')) + 1) + 1) END) AS word FROM text_lines),
c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n AS "count"
FROM c ORDER BY n DESC, word LIMIT 20
