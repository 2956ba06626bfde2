-- Per file: lines, repeated deliveries and the kinds of damaged lines.
WITH per_line AS (SELECT file_id, line_no, count(*) AS copies, any_value(line) AS line
                  FROM text_lines GROUP BY file_id, line_no)
SELECT file_id, count(*) AS n_lines, CAST(sum(copies - 1) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE line IS NULL) AS n_null,
       count(*) FILTER (WHERE starts_with(line, chr(65279))) AS n_bom,
       count(*) FILTER (WHERE contains(line, chr(65533))) AS n_replacement,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS n_cr,
       count(*) FILTER (WHERE regexp_matches(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]')) AS n_control,
       count(*) FILTER (WHERE length(line) > 10000) AS n_long,
       count(*) FILTER (WHERE regexp_matches(line, '[^\x00-\x7F]')) AS n_nonascii
FROM per_line GROUP BY file_id
