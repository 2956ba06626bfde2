-- Per UTC day of delivery: rows, distinct lines, repeats, blank and null lines, words.
WITH per_line AS (SELECT file_id, line_no, line, CAST(read_at AS DATE) AS day, count(*) AS copies
                  FROM text_lines GROUP BY ALL)
SELECT day, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_lines,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE regexp_full_match(line, '[\x00-\x20]*')) AS blank_lines,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       CAST(coalesce(sum(len(regexp_extract_all(line, '[a-zA-Z'']+'))), 0) AS BIGINT) AS n_words
FROM per_line GROUP BY day
