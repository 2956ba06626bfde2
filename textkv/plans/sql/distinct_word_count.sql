-- Exact totals of word occurrences, distinct words, distinct folded words and lines.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines)
SELECT (SELECT count(*) FROM words) AS n_words,
       (SELECT count(DISTINCT word) FROM words) AS n_distinct,
       (SELECT count(DISTINCT lower(word)) FROM words) AS n_distinct_folded,
       (SELECT count(*) FROM lines WHERE line IS NOT NULL) AS n_lines
