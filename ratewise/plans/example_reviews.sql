-- Three reviews for each category and polarity that hold most of its five top words.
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
  SELECT category_t AS category, upper(polarity) AS sentiment, word, count(*) AS n FROM words WHERE category_t <> '' AND polarity IN ('positive', 'negative') GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category, sentiment ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts
), held AS (
  SELECT w.category_t AS category, upper(w.polarity) AS sentiment, w.line_id, count(DISTINCT w.word) AS n_top_words
  FROM words w JOIN ranked r ON r.rank <= 5 AND r.category = w.category_t AND r.sentiment = upper(w.polarity) AND r.word = w.word GROUP BY ALL
), candidates AS (
  SELECT h.*, regexp_replace(t.review_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS review_id, t.comment, len(t.tokens) AS n_words
  FROM held h JOIN tokens t USING (line_id)
), firsts AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY category, sentiment, review_id ORDER BY n_top_words DESC, n_words, line_id) = 1
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY category, sentiment ORDER BY n_top_words DESC, n_words, line_id) AS place FROM firsts
)
SELECT category, sentiment, CAST(place AS INTEGER) AS rank, line_id, review_id, comment, CAST(n_top_words AS INTEGER) AS n_top_words, CAST(n_words AS INTEGER) AS n_words
FROM placed WHERE place <= 3
