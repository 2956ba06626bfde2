-- Per person, each record_id once: non-null amounts and their mean.
WITH s AS (SELECT DISTINCT record_id, person, amount, sold_at, loaded_at FROM sales_records)
SELECT person, count(amount) AS n, avg(amount) AS mean FROM s WHERE person IS NOT NULL GROUP BY person
