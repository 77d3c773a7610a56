-- Each movie's ratings by month, with the number and mean of all its ratings so far.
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
), months AS (
  SELECT movie_id, CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month, count(*) AS n, sum(rating) AS total
  FROM ratings WHERE rating IS NOT NULL AND rated_at < 253402300800 GROUP BY ALL
)
SELECT movie_id, month, n AS n_ratings, CAST(sum(n) OVER so_far AS BIGINT) AS n_to_date, sum(total) OVER so_far / sum(n) OVER so_far AS avg_to_date
FROM months WINDOW so_far AS (PARTITION BY movie_id ORDER BY month)
