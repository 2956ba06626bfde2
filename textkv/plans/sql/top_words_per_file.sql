-- The five most frequent words of each file.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines),
counts AS (SELECT file_id, word, count(*) AS count FROM words GROUP BY file_id, word)
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY count DESC, word) AS INTEGER) AS rank,
       word, count
FROM counts QUALIFY rank <= 5
