-- Per key directory: one file, its '\n'-separated lines and the MD5 of those lines sorted.
WITH lines AS (SELECT route_key, unnest(string_split(payload, chr(10))) AS line
               FROM routed_records
               WHERE route_key IS NOT NULL AND route_key <> '' AND payload IS NOT NULL)
SELECT route_key, CAST(1 AS BIGINT) AS n_files, count(*) AS n_lines,
       md5(string_agg(line, chr(10) ORDER BY line)) AS digest
FROM lines GROUP BY route_key
