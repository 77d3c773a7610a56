-- One average-and-count line per genre, by genre.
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
), genre_report AS (
  SELECT row_number() OVER (ORDER BY genre) AS seq,
         genre || chr(9) || 'AverageRating: ' || printf('%.2f', round(CAST(CAST(avg_rating AS VARCHAR) AS DECIMAL(38, 18)), 2)) || ' (TotalRatings: ' || n_ratings || ')' AS text
  FROM (SELECT g.genre, avg(v.rating) AS avg_rating, count(*) AS n_ratings
        FROM valid v JOIN movies m USING (movie_id), unnest(m.genres) AS g(genre) GROUP BY g.genre) s
)
SELECT seq, text FROM genre_report
