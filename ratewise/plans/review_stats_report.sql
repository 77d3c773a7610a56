-- Aspect, category and frequent-word sections, each ordered by item.
WITH review_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), reviews AS (
  SELECT line_id, src, f[1] AS review_id, f[2] AS comment, f[3] AS category, f[4] AS aspect,
         f[5] AS sentiment, f[6:] AS extra,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category_t, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aspect_t, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS polarity
  FROM review_fields WHERE len(f) >= 5
), stop AS (
  SELECT list(DISTINCT lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS words FROM stopword_lines
), tokens AS (
  SELECT r.*, list_filter(
           string_split_regex(regexp_replace(lower(r.comment), '[^a-zàáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ \t\n\x0B\f\r]', '', 'g'),
                              '[ \t\n\x0B\f\r]+'),
           lambda x: x <> '' AND NOT list_contains(stop.words, x)) AS tokens
  FROM reviews r, stop
), words AS (
  SELECT t.*, w.word FROM tokens t, unnest(t.tokens) AS w(word)
), stats_report AS (
  SELECT row_number() OVER (ORDER BY s, item) AS seq,
         CASE metric WHEN 'aspect' THEN '[Khía cạnh] ' WHEN 'category' THEN '[Phân loại] '
                     ELSE '[Từ khóa > 500 lần] ' END || item || chr(9) || n AS text
  FROM (SELECT metric, item, n, CASE metric WHEN 'aspect' THEN 0 WHEN 'category' THEN 1 ELSE 2 END AS s FROM (
    SELECT 'aspect' AS metric, aspect_t AS item, count(*) AS n FROM reviews WHERE aspect_t <> '' GROUP BY 2
    UNION ALL SELECT 'category', category_t, count(*) FROM reviews WHERE category_t <> '' GROUP BY 2
    UNION ALL SELECT 'word', word, count(*) FROM words GROUP BY 2 HAVING count(*) > 500) x) y
)
SELECT seq, text FROM stats_report
