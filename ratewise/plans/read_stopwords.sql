-- Distinct trimmed, lower-cased stop words.
SELECT DISTINCT lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM stopword_lines
