-- digit_feature_ranges
WITH dig_t AS (SELECT path, regexp_replace(content, '\r(\n|$)', '\1', 'g') AS txt, regexp_extract(path, '([^/]*)$', 1) AS id,
                   regexp_extract(path, '(?:^|/)([^/]+)/[^/]*$', 1) AS folder FROM digit_files),
dig_p AS (SELECT id, CASE folder WHEN 'trainingDigits' THEN 'train' WHEN 'testDigits' THEN 'test' END AS role,
                 CASE WHEN regexp_full_match(split_part(split_part(id, '.', 1), '_', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(split_part(id, '.', 1), '_', 1) AS INTEGER) END AS label,
                 regexp_matches(txt, '^([0-9]{32}[^\n]*\n){31}[0-9]{32}') AS ok, txt FROM dig_t),
digits AS (SELECT id, role, label,
                  list_transform(string_split(regexp_replace(array_to_string(list_slice(string_split(txt, chr(10)), 1, 32),
                      chr(10)), '([0-9]{32})[^\n]*\n?', '\1', 'g'), ''), lambda c: CAST(c AS DOUBLE)) AS features
           FROM dig_p WHERE role IS NOT NULL AND label IS NOT NULL AND ok),
e AS (SELECT unnest(features) AS v, unnest(range(0, len(features))) AS pos FROM digits WHERE role = 'train')
SELECT CAST(pos AS INTEGER) AS pos, min(v) AS minimum, max(v) - min(v) AS range FROM e GROUP BY pos
