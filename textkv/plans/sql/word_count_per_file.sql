-- Occurrences of each word within each file.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines)
SELECT file_id, word, count(*) AS count FROM words GROUP BY file_id, word
