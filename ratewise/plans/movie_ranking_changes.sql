-- Each movie's place by average rating before and after the second rating file.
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
), title_fields AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM movie_lines
), titles AS (
  SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS movie_id, arg_max(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), line_id) AS title
  FROM title_fields WHERE len(f) >= 2 GROUP BY 1
), means AS (
  SELECT movie_id, count(*) AS n_after, avg(rating) AS avg_after, count(*) FILTER (src = 'ratings_1.txt') AS n_before, avg(rating) FILTER (src = 'ratings_1.txt') AS avg_before
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
), before AS (
  SELECT movie_id, avg_before, row_number() OVER (ORDER BY avg_before DESC, movie_id) AS rank_before
  FROM means WHERE n_before >= 5 AND avg_before > 0 AND NOT isnan(avg_before)
), after AS (
  SELECT movie_id, avg_after, row_number() OVER (ORDER BY avg_after DESC, movie_id) AS rank_after
  FROM means WHERE n_after >= 5 AND avg_after > 0 AND NOT isnan(avg_after)
)
SELECT movie_id, coalesce(title, 'Unknown Movie (' || movie_id || ')') AS title, rank_before, avg_before, rank_after, avg_after
FROM before FULL JOIN after USING (movie_id) LEFT JOIN titles USING (movie_id)
