-- Most positive and most negative aspect; always one row.
WITH review_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), reviews AS (
  SELECT line_id, src, f[1] AS review_id, f[2] AS comment, f[3] AS category, f[4] AS aspect,
         f[5] AS sentiment, f[6:] AS extra,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category_t, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aspect_t, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS polarity
  FROM review_fields WHERE len(f) >= 5
), c AS (
  SELECT aspect_t AS aspect, count(*) FILTER (WHERE polarity = 'positive') AS p,
         count(*) FILTER (WHERE polarity = 'negative') AS q
  FROM reviews WHERE aspect_t <> '' AND polarity IN ('positive', 'negative') GROUP BY 1
)
SELECT coalesce((SELECT aspect FROM c WHERE p > 0 ORDER BY p DESC, aspect LIMIT 1), '') AS positive_aspect,
       coalesce((SELECT max(p) FROM c WHERE p > 0), 0) AS n_positive,
       coalesce((SELECT aspect FROM c WHERE q > 0 ORDER BY q DESC, aspect LIMIT 1), '') AS negative_aspect,
       coalesce((SELECT max(q) FROM c WHERE q > 0), 0) AS n_negative
