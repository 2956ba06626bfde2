-- 'person: n' with n the person's distinct sales.
WITH s AS (SELECT DISTINCT record_id, person, amount, sold_at, loaded_at FROM sales_records)
SELECT person || ': ' || CAST(count(*) AS VARCHAR) AS line FROM s WHERE person IS NOT NULL GROUP BY person
