-- Polarity counts per aspect, a separator and the two leader lines.
WITH review_fields AS (
  SELECT line_id, src, string_split(regexp_replace(line, ';+$', ''), ';') AS f FROM review_lines
), reviews AS (
  SELECT line_id, src, f[1] AS review_id, f[2] AS comment, f[3] AS category, f[4] AS aspect,
         f[5] AS sentiment, f[6:] AS extra,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category_t, regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aspect_t, lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS polarity
  FROM review_fields WHERE len(f) >= 5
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
)
SELECT seq, text FROM aspect_report
