-- The ten persons with the highest total, total descending then person.
WITH s AS (SELECT DISTINCT record_id, person, amount, sold_at, loaded_at FROM sales_records),
t AS (SELECT person, sum(amount) AS total, count(*) AS n_sales FROM s WHERE person IS NOT NULL GROUP BY person)
SELECT CAST(row_number() OVER (ORDER BY total DESC, person) AS INTEGER) AS rank, person, total, n_sales
FROM t WHERE total IS NOT NULL ORDER BY total DESC, person LIMIT 10
