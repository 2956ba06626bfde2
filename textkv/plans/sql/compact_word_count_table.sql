SELECT *, 1 AS n_records
FROM (
-- Word counts over the lines of listed files, with the latest listing date of a file holding the word.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT l.file_id, CAST(f.modified_at AS DATE) AS day,
                 unnest(regexp_extract_all(l.line, '[a-zA-Z'']+')) AS word
          FROM lines l JOIN text_files f USING (file_id))
SELECT word, count(*) AS count, max(day) AS last_day FROM words GROUP BY word
)
