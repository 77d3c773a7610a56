-- Rows and distinct ids in each typed table, ratings by year.
SELECT 'ratings' AS table_name, part, count(*) AS n_rows, count(DISTINCT movie_id) AS n_ids FROM (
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
)
  SELECT movie_id, CASE WHEN rated_at < 253402300800 THEN CAST(year(make_timestamp(rated_at * 1000000)) AS VARCHAR) ELSE 'undated' END AS part FROM ratings
) GROUP BY part
UNION ALL
SELECT 'movies', 'all', count(*), count(DISTINCT movie_id) FROM (
WITH movie_fields AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM movie_lines
), movie_text AS (
  SELECT line_id, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS movie_id, regexp_replace(array_to_string(f[2:len(f)-1], ','), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         regexp_replace(f[len(f)], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS gf
  FROM movie_fields WHERE len(f) >= 3
), movies AS (
  SELECT movie_id, arg_max(title, line_id) AS title,
         arg_max(CASE WHEN regexp_full_match(gf, '\|+') THEN []::VARCHAR[]
                      ELSE list_transform(string_split(regexp_replace(gf, '\|+$', ''), '|'),
                                          lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END, line_id) AS genres
  FROM movie_text GROUP BY 1
)
SELECT movie_id, title, genres FROM movies
)
UNION ALL
SELECT 'users', 'all', count(*), count(DISTINCT user_id) FROM (
WITH user_fields AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM user_lines
), user_text AS (
  SELECT line_id, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS gender,
         CASE WHEN len(f) >= 3 AND regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS age
  FROM user_fields WHERE len(f) >= 2
), user_latest AS (
  SELECT user_id, arg_max(gender, line_id) AS gender,
         arg_max(age, line_id) FILTER (WHERE age IS NOT NULL) AS age
  FROM user_text GROUP BY 1
), users AS (
  SELECT user_id, gender, age,
         CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35' WHEN age <= 50 THEN '35-50'
              WHEN age > 50 THEN '50+' END AS age_group
  FROM user_latest
)
SELECT user_id, gender, age, age_group FROM users
)
UNION ALL
SELECT 'reviews', 'all', count(*), count(DISTINCT review_id) FROM (
WITH review_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), reviews AS (
  SELECT line_id, src, f[1] AS review_id, f[2] AS comment, f[3] AS category, f[4] AS aspect,
         f[5] AS sentiment, f[6:] AS extra,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category_t, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aspect_t, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS polarity
  FROM review_fields WHERE len(f) >= 5
)
SELECT line_id, src, review_id, comment, category, aspect, sentiment, extra FROM reviews
)
