-- Sales further from the seller's median than 20 times the median of all such distances.
WITH s AS (SELECT DISTINCT record_id, person, CASE WHEN isfinite(amount) THEN CAST(round(amount, 2) AS DECIMAL(18, 2)) END AS amount
           FROM sales_records WHERE person IS NOT NULL),
a AS (SELECT person, amount, record_id, row_number() OVER (PARTITION BY person ORDER BY amount, record_id) AS i,
             count(*) OVER (PARTITION BY person) AS n FROM s WHERE amount IS NOT NULL),
m AS (SELECT person, CAST(sum(amount) * 1000 / count(*) AS BIGINT) AS median FROM a WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY person),
d AS (SELECT a.person, record_id, amount, median, CAST(abs(amount * 1000 - median) AS BIGINT) AS dev, n,
             row_number() OVER (PARTITION BY a.person ORDER BY abs(amount * 1000 - median), record_id) AS i FROM a JOIN m USING (person)),
p AS (SELECT person, sum(dev) * 10 // count(*) AS spread FROM d WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY person)
SELECT record_id, person, amount, CAST(CAST(median AS DECIMAL(20, 0)) * 0.001 AS DECIMAL(20, 3)) AS median,
       CAST(CAST(spread AS DECIMAL(16, 0)) * 0.0001 AS DECIMAL(21, 4)) AS spread
FROM d JOIN p USING (person) WHERE dev * 10 > 20 * spread
