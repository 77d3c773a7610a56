-- Rater profiles, latest valid value per attribute.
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
