-- Per person and UTC day of sale: sales and total.
WITH s AS (SELECT DISTINCT record_id, person, amount, sold_at, loaded_at FROM sales_records)
SELECT person, CAST(sold_at AS DATE) AS day, count(*) AS n_sales, sum(amount) AS total
FROM s WHERE person IS NOT NULL GROUP BY 1, 2
