-- Count and mean per movie, gender and age group.
WITH rating_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rating_lines
), rating_text AS (
  SELECT line_id, src, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS movie_id, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rt
  FROM rating_fields WHERE len(f) >= 3
), ratings AS (
  SELECT line_id, src, user_id, movie_id,
         CASE WHEN regexp_full_match(rt, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)[fFdD]?)')
              THEN TRY_CAST(regexp_replace(rt, '[fFdD]$', '') AS DOUBLE) END AS rating
  FROM rating_text
), valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL
), user_fields AS (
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
SELECT v.movie_id, upper(u.gender) AS gender, u.age_group, count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM valid v JOIN users u USING (user_id)
WHERE upper(u.gender) IN ('M', 'F') AND u.age_group IS NOT NULL
GROUP BY 1, 2, 3
