-- Non-null lines as read back from text: one trailing '\r' dropped, inner '\r' splitting lines.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines WHERE line IS NOT NULL)
SELECT unnest(string_split(regexp_replace(line, '\r$', ''), chr(13))) AS line FROM lines
