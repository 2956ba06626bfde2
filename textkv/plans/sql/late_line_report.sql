-- Per listed file: lines delivered more than 24 hours after the file was written.
WITH lines AS (SELECT DISTINCT file_id, line_no, read_at FROM text_lines),
d AS (SELECT l.file_id, f.path, epoch_us(l.read_at) - epoch_us(f.modified_at) AS d
      FROM lines l JOIN text_files f USING (file_id))
SELECT file_id, path, count(*) FILTER (WHERE d > 86400000000) AS n_late, max(d) / 3.6e9 AS max_delay_hours
FROM d GROUP BY file_id, path HAVING count(*) FILTER (WHERE d > 86400000000) > 0
