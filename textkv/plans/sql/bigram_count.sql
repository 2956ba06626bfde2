-- Occurrences of each pair of consecutive words within a line.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
ws AS (SELECT regexp_extract_all(line, '[a-zA-Z'']+') AS ws FROM lines WHERE line IS NOT NULL),
pairs AS (SELECT unnest(list_slice(ws, 1, len(ws) - 1)) AS first_word,
                 unnest(list_slice(ws, 2, len(ws))) AS second_word
          FROM ws WHERE len(ws) >= 2)
SELECT first_word, second_word, count(*) AS count FROM pairs GROUP BY 1, 2
