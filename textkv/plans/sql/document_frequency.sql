-- For each word, the files containing it and its total occurrences.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines)
SELECT word, count(DISTINCT file_id) AS n_files, count(*) AS count FROM words GROUP BY word
