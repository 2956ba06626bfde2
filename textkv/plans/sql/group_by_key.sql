-- Per key: non-null payloads, null payloads, and MD5 of the payloads sorted and joined with '\n'.
SELECT route_key, count(payload) AS n_values, count(*) FILTER (WHERE payload IS NULL) AS n_null,
       md5(coalesce(string_agg(payload, chr(10) ORDER BY payload), '')) AS digest
FROM routed_records WHERE route_key IS NOT NULL GROUP BY route_key
