-- Seller keys equal after trimming U+0020 and folding A-Z, with their raw spellings.
WITH p AS (SELECT person, count(*) AS n FROM sales_records WHERE person IS NOT NULL GROUP BY person),
q AS (SELECT translate(trim(person, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm, person, n FROM p)
SELECT norm, count(*) AS n_variants, list_sort(list(person)) AS variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM q GROUP BY norm HAVING count(*) >= 2
