-- Review lines dropped by the reader or left out by the polarity and label jobs.
WITH vf AS (
  SELECT line_id, src, line, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), r AS (
  SELECT line_id, src, line,
         CASE WHEN len(f) < 5 THEN 'too_few_fields'
              WHEN regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' OR regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'no_label'
              WHEN lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) NOT IN ('positive', 'negative') THEN 'no_polarity' END AS reason
  FROM vf
)
SELECT * FROM r WHERE reason IS NOT NULL
