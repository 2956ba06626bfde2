-- Per listed file: line, null, blank and word counts and the longest line.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
per_file AS (
  SELECT file_id, count(line) AS n_lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
         count(*) FILTER (WHERE regexp_full_match(line, '[\x00-\x20]*')) AS blank_lines,
         sum(len(regexp_extract_all(line, '[a-zA-Z'']+'))) AS n_words,
         max(length(line)) AS max_chars
  FROM lines GROUP BY file_id)
SELECT f.file_id, f.path, coalesce(p.n_lines, 0) AS n_lines, coalesce(p.null_lines, 0) AS null_lines,
       coalesce(p.blank_lines, 0) AS blank_lines, CAST(coalesce(p.n_words, 0) AS BIGINT) AS n_words,
       CAST(p.max_chars AS INTEGER) AS max_chars
FROM text_files f LEFT JOIN per_file p USING (file_id)
