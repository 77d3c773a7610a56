-- Review lines that arrived more than once.
SELECT line, count(*) AS n_lines, list(line_id ORDER BY line_id) AS line_ids,
       len(string_split(regexp_replace(line, ';+$', ''), ';')) >= 5 AS counted
FROM review_lines GROUP BY line HAVING count(*) > 1
