-- The word-count job's text output: one 'word: count' line per distinct word.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines)
SELECT word || ': ' || CAST(count(*) AS VARCHAR) AS line FROM words GROUP BY word
