-- Per input table: lines, short lines, unusable values and exact repeats.
WITH rf AS (SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rating_lines),
mf AS (SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM movie_lines),
uf AS (SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM user_lines),
vf AS (SELECT line, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines),
checks AS (
  SELECT 'rating_lines' AS table_name, line, len(f) < 3 AS short,
         NOT regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)[fFdD]?)') AS bad FROM rf
  UNION ALL
  SELECT 'movie_lines', line, len(f) < 3,
         regexp_full_match(regexp_replace(f[len(f)], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\|+') FROM mf
  UNION ALL
  SELECT 'user_lines', line, len(f) < 2,
         len(f) < 3 OR NOT coalesce(regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
                                    AND TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) IS NOT NULL, false) FROM uf
  UNION ALL
  SELECT 'review_lines', line, len(f) < 5, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) NOT IN ('positive', 'negative') FROM vf
  UNION ALL
  SELECT 'stopword_lines', line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '', false FROM stopword_lines
)
SELECT table_name, count(*) AS n_lines, count(*) FILTER (WHERE short) AS n_short,
       count(*) FILTER (WHERE NOT short AND bad) AS n_bad_value,
       count(*) - count(DISTINCT line) AS n_repeated
FROM checks GROUP BY table_name
