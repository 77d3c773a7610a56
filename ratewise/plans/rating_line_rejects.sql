-- Rating lines skipped by the rating jobs, with the reason.
WITH rf AS (
  SELECT line_id, src, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rating_lines
)
SELECT line_id, src, line,
       CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'bad_rating' END AS reason
FROM rf
WHERE len(f) < 3 OR NOT regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)[fFdD]?)')
