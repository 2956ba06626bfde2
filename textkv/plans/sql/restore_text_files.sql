-- For each path its latest file, and the lines, size and MD5 of the text they make up.
WITH f AS (SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id FROM text_files GROUP BY path),
l AS (SELECT DISTINCT file_id, line_no, line FROM text_lines WHERE line IS NOT NULL),
t AS (SELECT file_id, count(*) AS n_lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes,
             md5(string_agg(concat(line, chr(10)), '' ORDER BY line_no)) AS digest FROM l GROUP BY file_id)
SELECT path, file_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_bytes, 0) AS n_bytes, coalesce(digest, md5('')) AS digest
FROM f LEFT JOIN t USING (file_id)
