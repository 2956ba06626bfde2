-- Non-blank line texts found at two or more positions.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines)
SELECT line, count(*) AS n_positions, count(DISTINCT file_id) AS n_files
FROM lines WHERE line IS NOT NULL AND NOT regexp_full_match(line, '[\x00-\x20]*')
GROUP BY line HAVING count(*) >= 2
