-- Valid ratings per movie and value.
WITH rating_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rating_lines
), rating_text AS (
  SELECT line_id, src, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS movie_id, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rt
  FROM rating_fields WHERE len(f) >= 3
), ratings AS (
  SELECT line_id, src, user_id, movie_id,
         CASE WHEN regexp_full_match(rt, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)[fFdD]?)')
              THEN TRY_CAST(regexp_replace(rt, '[fFdD]$', '') AS DOUBLE) END AS rating
  FROM rating_text
), valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL
)
SELECT movie_id, rating, count(*) AS n FROM valid GROUP BY 1, 2
