-- Per word-length key: values collected, distinct values, MD5 of the sorted values.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines)
SELECT CAST(length(word) AS VARCHAR) AS key, count(*) AS n_values, count(DISTINCT word) AS n_distinct,
       md5(string_agg(word, chr(10) ORDER BY word)) AS digest
FROM words GROUP BY 1
