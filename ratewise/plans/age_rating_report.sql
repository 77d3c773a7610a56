-- Four age-group averages per rated movie, by movie id.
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
), movie_fields AS (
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
), age_report AS (
  SELECT row_number() OVER (ORDER BY movie_id) AS seq,
         title || chr(9) || '[0-18: ' || printf('%.2f', round(CAST(CAST(a1 AS VARCHAR) AS DECIMAL(38, 18)), 2)) || ', 18-35: ' || printf('%.2f', round(CAST(CAST(a2 AS VARCHAR) AS DECIMAL(38, 18)), 2)) || ', 35-50: ' || printf('%.2f', round(CAST(CAST(a3 AS VARCHAR) AS DECIMAL(38, 18)), 2))
               || ', 50+: ' || printf('%.2f', round(CAST(CAST(a4 AS VARCHAR) AS DECIMAL(38, 18)), 2)) || ']' AS text
  FROM (SELECT r.movie_id, coalesce(m.title, 'Unknown Movie (' || r.movie_id || ')') AS title,
               coalesce(avg(r.rating) FILTER (WHERE u.age_group = '0-18'), 0.0) AS a1,
               coalesce(avg(r.rating) FILTER (WHERE u.age_group = '18-35'), 0.0) AS a2,
               coalesce(avg(r.rating) FILTER (WHERE u.age_group = '35-50'), 0.0) AS a3,
               coalesce(avg(r.rating) FILTER (WHERE u.age_group = '50+'), 0.0) AS a4
        FROM ratings r LEFT JOIN users u USING (user_id) LEFT JOIN movies m USING (movie_id)
        GROUP BY r.movie_id, m.title) s
)
SELECT seq, text FROM age_report
