-- Five words that set each category apart, among words with more than 500 occurrences.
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
), counts AS (
  SELECT category_t AS category, word, count(*) AS n FROM words WHERE category_t <> '' GROUP BY ALL
), totals AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY word) AS BIGINT) AS n_total, sum(n) OVER (PARTITION BY category) AS n_category, sum(n) OVER () AS n_all
  FROM counts
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY n / n_total DESC, word) AS INTEGER) AS rank
  FROM totals WHERE n_total > 500
)
SELECT category, rank, word, n, n_total, (n / n_category) / (n_total / n_all) AS lift FROM ranked WHERE rank <= 5
