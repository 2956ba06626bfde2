-- One file per key named 'route-' + percent-encoded key + '.txt', with its line count.
SELECT 'route-' || CASE WHEN left(route_key, 1) = '.' THEN '%2E' || url_encode(substr(route_key, 2)) WHEN left(route_key, 1) = '_' THEN '%5F' || url_encode(substr(route_key, 2)) ELSE url_encode(route_key) END || '.txt' AS file_name, route_key,
       CAST(sum(len(string_split(payload, chr(10)))) AS BIGINT) AS n_lines
FROM routed_records WHERE route_key IS NOT NULL AND payload IS NOT NULL GROUP BY route_key
