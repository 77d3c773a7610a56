-- The statistics, aspect, sentiment-words and category-words reports together.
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
), aspect_counts AS (
  SELECT aspect_t AS aspect, count(*) FILTER (WHERE polarity = 'positive') AS p,
         count(*) FILTER (WHERE polarity = 'negative') AS q
  FROM reviews WHERE aspect_t <> '' AND polarity IN ('positive', 'negative') GROUP BY 1
), aspect_report AS (
  SELECT row_number() OVER (ORDER BY s, k) AS seq, text FROM (
    SELECT 0 AS s, aspect AS k, aspect || chr(9) || '-> Positive: ' || p || ', Negative: ' || q AS text FROM aspect_counts
    UNION ALL SELECT 1, '', repeat('-', 41) || chr(9)
    UNION ALL SELECT 2, '', '[KẾT QUẢ] Khía cạnh TÍCH CỰC nhất:' || chr(9)
        || coalesce((SELECT aspect FROM aspect_counts WHERE p > 0 ORDER BY p DESC, aspect LIMIT 1), '')
        || ' (' || coalesce((SELECT max(p) FROM aspect_counts WHERE p > 0), 0) || ' lượt)'
    UNION ALL SELECT 3, '', '[KẾT QUẢ] Khía cạnh TIÊU CỰC nhất:' || chr(9)
        || coalesce((SELECT aspect FROM aspect_counts WHERE q > 0 ORDER BY q DESC, aspect LIMIT 1), '')
        || ' (' || coalesce((SELECT max(q) FROM aspect_counts WHERE q > 0), 0) || ' lượt)'
  ) l
), sentiment_words_counts AS (
  SELECT category_t AS category, upper(polarity) AS sentiment, word, count(*) AS n FROM words WHERE category_t <> '' AND polarity IN ('positive', 'negative') GROUP BY ALL
), sentiment_words_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, sentiment ORDER BY n DESC, word) AS rank FROM sentiment_words_counts
), sentiment_words_report AS (
  SELECT row_number() OVER (ORDER BY label) AS seq, label || chr(9) || '-> Top 5 từ: ' || words AS text FROM (
    SELECT '[Phân loại: ' || category || '] - Cảm xúc ' || sentiment AS label, string_agg(word || '(' || n || ')', ', ' ORDER BY rank) AS words
    FROM sentiment_words_ranked WHERE rank <= 5 GROUP BY category, sentiment) g
), category_words_counts AS (
  SELECT category_t AS category, word, count(*) AS n FROM words WHERE category_t <> '' GROUP BY ALL
), category_words_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, word) AS rank FROM category_words_counts
), category_words_report AS (
  SELECT row_number() OVER (ORDER BY label) AS seq, label || chr(9) || '-> 5 từ liên quan nhất: ' || words AS text FROM (
    SELECT '[Phân loại: ' || category || ']' AS label, string_agg(word || '(' || n || ')', ', ' ORDER BY rank) AS words
    FROM category_words_ranked WHERE rank <= 5 GROUP BY category) g
)
SELECT 'stats' AS report, seq, text FROM stats_report
UNION ALL SELECT 'aspect', seq, text FROM aspect_report
UNION ALL SELECT 'sentiment_words', seq, text FROM sentiment_words_report
UNION ALL SELECT 'category_words', seq, text FROM category_words_report
