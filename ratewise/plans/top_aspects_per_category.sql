-- Per category, the most positive and most negative aspect.
WITH review_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), reviews AS (
  SELECT line_id, src, f[1] AS review_id, f[2] AS comment, f[3] AS category, f[4] AS aspect,
         f[5] AS sentiment, f[6:] AS extra,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category_t, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aspect_t, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS polarity
  FROM review_fields WHERE len(f) >= 5
), c AS (
  SELECT category_t AS category, aspect_t AS aspect,
         count(*) FILTER (WHERE polarity = 'positive') AS p,
         count(*) FILTER (WHERE polarity = 'negative') AS q
  FROM reviews WHERE category_t <> '' AND aspect_t <> '' AND polarity IN ('positive', 'negative')
  GROUP BY 1, 2
)
SELECT category,
       CASE WHEN max(p) > 0 THEN arg_min(aspect, (-p, aspect)) ELSE '' END AS positive_aspect,
       max(p) AS n_positive,
       CASE WHEN max(q) > 0 THEN arg_min(aspect, (-q, aspect)) ELSE '' END AS negative_aspect,
       max(q) AS n_negative
FROM c GROUP BY category
