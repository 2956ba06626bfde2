-- One row per (file_id, line_no) with its line and earliest delivery time.
SELECT file_id, line_no, any_value(line) AS line, timezone('UTC', min(read_at)) AS read_at
FROM text_lines GROUP BY file_id, line_no
