-- The catalog flattened to one row per genre-list entry.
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
SELECT movie_id, CAST(g.pos AS INTEGER) AS position, title, genres[g.pos] AS genre
FROM movies, unnest(generate_series(1, len(genres))) AS g(pos)
WHERE len(genres) > 0
