-- Rows per non-empty aspect.
WITH review_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), reviews AS (
  SELECT line_id, src, f[1] AS review_id, f[2] AS comment, f[3] AS category, f[4] AS aspect,
         f[5] AS sentiment, f[6:] AS extra,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category_t, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aspect_t, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS polarity
  FROM review_fields WHERE len(f) >= 5
)
SELECT aspect_t AS aspect, count(*) AS n FROM reviews WHERE aspect_t <> '' GROUP BY 1
