-- Records, null payloads and payload bytes per key and UTC day.
SELECT route_key, CAST(emitted_at AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE payload IS NULL) AS n_null,
       CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS bytes, CAST(max(strlen(payload)) AS BIGINT) AS max_bytes
FROM routed_records WHERE route_key IS NOT NULL GROUP BY 1, 2
