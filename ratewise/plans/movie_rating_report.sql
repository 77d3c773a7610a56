-- Per-movie average lines by movie id, then the best-movie footer.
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
), title_fields AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM movie_lines
), titles AS (
  SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS movie_id, arg_max(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), line_id) AS title
  FROM title_fields WHERE len(f) >= 2 GROUP BY 1
), stats AS (
  SELECT v.movie_id, coalesce(t.title, 'Unknown Movie (' || v.movie_id || ')') AS title,
         avg(v.rating) AS avg_rating, count(*) AS n_ratings
  FROM valid v LEFT JOIN titles t USING (movie_id)
  GROUP BY v.movie_id, t.title
), movie_report AS (
  SELECT row_number() OVER (ORDER BY section, k) AS seq, text FROM (
    SELECT 0 AS section, movie_id AS k,
           title || chr(9) || 'AverageRating: ' || printf('%.2f', round(CAST(CAST(avg_rating AS VARCHAR) AS DECIMAL(38, 18)), 2)) || ' (TotalRatings: ' || n_ratings || ')' AS text
    FROM stats
    UNION ALL
    SELECT 1, '', '--- KẾT QUẢ ĐẶC BIỆT ---' || chr(9) || title || ' is the highest rated movie with an average rating of '
                  || printf('%.2f', round(CAST(CAST(avg_rating AS VARCHAR) AS DECIMAL(38, 18)), 2)) || ' among movies with at least 5 ratings.'
    FROM (SELECT * FROM stats WHERE n_ratings >= 5 AND avg_rating > 0 AND NOT isnan(avg_rating)
          ORDER BY avg_rating DESC, movie_id LIMIT 1) top
    WHERE title <> ''
  ) l
)
SELECT seq, text FROM movie_report
