-- Word counts with A-Z folded to a-z, and the number of spellings seen.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines)
SELECT lower(word) AS word, count(*) AS count, count(DISTINCT word) AS n_forms FROM words GROUP BY 1
