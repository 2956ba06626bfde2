-- One row per word occurrence with its 1-based position in the line.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
ws AS (SELECT file_id, line_no, regexp_extract_all(line, '[a-zA-Z'']+') AS ws FROM lines)
SELECT file_id, line_no, CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS pos, unnest(ws) AS word
FROM ws
