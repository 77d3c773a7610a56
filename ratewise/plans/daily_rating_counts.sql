-- Count and mean of valid ratings per UTC day of rating time.
WITH rating_fields AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rating_lines
), timed AS (
  SELECT regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rt, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS secs FROM rating_fields WHERE len(f) >= 3
), v AS (
  SELECT TRY_CAST(regexp_replace(rt, '[fFdD]$', '') AS DOUBLE) AS rating,
         CAST(to_timestamp(TRY_CAST(secs AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM timed
  WHERE regexp_full_match(rt, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)[fFdD]?)') AND regexp_full_match(secs, '[0-9]+')
)
SELECT day, count(*) AS n_ratings, avg(rating) AS avg_rating FROM v WHERE day IS NOT NULL GROUP BY day
