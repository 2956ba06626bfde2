-- Sink setting 4 frames every key's file with 'BEGIN' and 'END'.
SELECT route_key, CAST(2 + sum(len(string_split(payload, chr(10)))) AS BIGINT) AS n_lines,
       'BEGIN' AS first_line, 'END' AS last_line
FROM routed_records WHERE route_key IS NOT NULL AND payload IS NOT NULL GROUP BY route_key
