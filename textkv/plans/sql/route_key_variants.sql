-- Route keys equal after trimming U+0020 and folding A-Z, with their raw spellings.
WITH k AS (SELECT route_key, count(*) AS n FROM routed_records WHERE route_key IS NOT NULL GROUP BY 1),
q AS (SELECT translate(trim(route_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm, route_key, n FROM k)
SELECT norm, count(*) AS n_variants, list_sort(list(route_key)) AS variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM q GROUP BY norm HAVING count(*) >= 2
