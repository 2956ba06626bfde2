-- Per source and day of the files' last change: files, lines and characters of the cleaned lines.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines WHERE line IS NOT NULL),
c AS (SELECT file_id, CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
      FROM lines)
SELECT regexp_extract(path, '/([^/]*)/[^/]*$', 1) AS source, CAST(modified_at AS DATE) AS day,
       count(DISTINCT file_id) AS n_files, count(*) AS n_lines,
       sum(length(line) - CAST(ends_with(line, chr(13)) AS INTEGER)) AS n_chars
FROM c JOIN text_files USING (file_id) GROUP BY 1, 2
