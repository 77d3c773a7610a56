-- Each rater's sessions: ratings at most a day after the one before.
WITH rating_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rating_lines
), rating_text AS (
  SELECT line_id, src, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS movie_id, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rt,
         CASE WHEN len(f) = 4 AND regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS rated_at
  FROM rating_fields WHERE len(f) >= 3
), ratings AS (
  SELECT line_id, src, user_id, movie_id, rated_at,
         CASE WHEN regexp_full_match(rt, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)[fFdD]?)')
              THEN TRY_CAST(regexp_replace(rt, '[fFdD]$', '') AS DOUBLE) END AS rating
  FROM rating_text
), timed AS (
  SELECT user_id, movie_id, rated_at, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
  FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 86400) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM timed
)
SELECT user_id, min(rated_at) AS start_time, max(rated_at) AS end_time, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM numbered GROUP BY user_id, session
