-- One file per word length, numbered in code-point order of the key.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines),
k AS (SELECT CAST(length(word) AS VARCHAR) AS key, count(*) AS n_lines FROM words GROUP BY 1)
SELECT key, printf('words-%05d-of-%05d.txt', row_number() OVER (ORDER BY key) - 1, count(*) OVER ()) AS file_name,
       n_lines
FROM k
