-- One row per review with its latest comment and all its labels.
WITH review_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), reviews AS (
  SELECT line_id, src, f[1] AS review_id, f[2] AS comment, f[3] AS category, f[4] AS aspect,
         f[5] AS sentiment, f[6:] AS extra,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category_t, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aspect_t, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS polarity
  FROM review_fields WHERE len(f) >= 5
), labelled AS (
  SELECT *, regexp_replace(review_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
         {'category': category_t, 'aspect': aspect_t, 'sentiment': polarity} AS label
  FROM reviews
)
SELECT id AS review_id, arg_max(comment, line_id) AS comment, count(*) AS n_lines,
       list_transform(list_sort(list(DISTINCT label)), lambda x: (x.category, x.aspect, x.sentiment)) AS labels
FROM labelled GROUP BY id
