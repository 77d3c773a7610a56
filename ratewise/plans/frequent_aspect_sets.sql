-- Every set of labels that at least one in a hundred labelled reviews holds.
WITH RECURSIVE review_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), reviews AS (
  SELECT line_id, src, f[1] AS review_id, f[2] AS comment, f[3] AS category, f[4] AS aspect,
         f[5] AS sentiment, f[6:] AS extra,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category_t, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aspect_t, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS polarity
  FROM review_fields WHERE len(f) >= 5
), labels AS (
  SELECT DISTINCT regexp_replace(review_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id, aspect_t || ' ' || polarity AS label
  FROM reviews WHERE aspect_t <> '' AND polarity IN ('positive', 'negative')
), sets AS (
  SELECT id, [label] AS labels, label AS largest FROM labels
  UNION ALL
  SELECT s.id, list_append(s.labels, l.label), l.label FROM sets s JOIN labels l ON l.id = s.id AND l.label > s.largest
), total AS (
  SELECT count(DISTINCT id) AS n FROM labels
), shares AS (
  SELECT label, count(*) / (SELECT n FROM total) AS share FROM labels GROUP BY label
), counted AS (
  SELECT labels, count(*) AS n_reviews FROM sets GROUP BY labels HAVING 100 * count(*) >= (SELECT n FROM total)
), chance AS (
  SELECT c.labels, product(s.share) AS p FROM (SELECT labels, unnest(labels) AS label FROM counted) c JOIN shares s USING (label) GROUP BY c.labels
)
SELECT labels, n_reviews, n_reviews / (SELECT n FROM total) / p AS lift FROM counted JOIN chance USING (labels)
