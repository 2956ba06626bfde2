-- Manifest of the by-length write: one file per word length holding its occurrences.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines)
SELECT CAST(length(word) AS VARCHAR) AS key, CAST(1 AS BIGINT) AS n_files, count(*) AS n_lines
FROM words GROUP BY 1
