-- Top five cleaned words per category, ordered by label.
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
), category_words_counts AS (
  SELECT category_t AS category, word, count(*) AS n FROM words WHERE category_t <> '' GROUP BY ALL
), category_words_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, word) AS rank FROM category_words_counts
), category_words_report AS (
  SELECT row_number() OVER (ORDER BY label) AS seq, label || chr(9) || '-> 5 từ liên quan nhất: ' || words AS text FROM (
    SELECT '[Phân loại: ' || category || ']' AS label, string_agg(word || '(' || n || ')', ', ' ORDER BY rank) AS words
    FROM category_words_ranked WHERE rank <= 5 GROUP BY category) g
)
SELECT seq, text FROM category_words_report
