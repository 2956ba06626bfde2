-- Each distinct word keyed by its length as a decimal string.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines)
SELECT CAST(length(word) AS VARCHAR) AS key, word AS value, count(*) AS n FROM words GROUP BY word
