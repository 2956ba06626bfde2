-- Keys holding at least 1% of the keyed records, ranked by size then key.
WITH k AS (SELECT route_key, count(*) AS n FROM routed_records WHERE route_key IS NOT NULL GROUP BY 1),
s AS (SELECT route_key, n, n / sum(n) OVER () AS share FROM k)
SELECT route_key, n, share, CAST(row_number() OVER (ORDER BY n DESC, route_key) AS INTEGER) AS rank
FROM s WHERE share >= 0.01
