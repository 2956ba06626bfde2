-- Occurrences, distinct words and share of all occurrences per word length.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines),
hist AS (SELECT CAST(length(word) AS INTEGER) AS word_length, count(*) AS n_words,
                count(DISTINCT word) AS n_distinct FROM words GROUP BY 1)
SELECT word_length, n_words, n_distinct, n_words / sum(n_words) OVER () AS share FROM hist
