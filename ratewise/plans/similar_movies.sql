-- The ten movies most similar to each movie by the cosine of their raters' mean ratings.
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
), vectors AS (
  SELECT user_id, movie_id, avg(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
), norms AS (
  SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM vectors GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, sum(a.rating * b.rating) AS product, count(*) AS n_common
  FROM vectors a JOIN vectors b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 5
), ranked AS (
  SELECT p.movie_id, p.other_movie_id, product / (m.norm * o.norm) AS similarity, n_common,
         CAST(row_number() OVER (PARTITION BY p.movie_id ORDER BY product / (m.norm * o.norm) DESC, p.other_movie_id) AS INTEGER) AS rank
  FROM pairs p JOIN norms m ON m.movie_id = p.movie_id JOIN norms o ON o.movie_id = p.other_movie_id
  WHERE m.norm > 0 AND o.norm > 0 AND isfinite(m.norm) AND isfinite(o.norm)
)
SELECT movie_id, rank, other_movie_id, similarity, n_common FROM ranked WHERE rank <= 10
