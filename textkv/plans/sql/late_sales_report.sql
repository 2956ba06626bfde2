-- Per UTC day of sale: sales, sales loaded over 24 hours late, their amount, largest delay.
WITH s AS (SELECT DISTINCT record_id, person, amount, sold_at, loaded_at FROM sales_records),
d AS (SELECT *, epoch_us(loaded_at) - epoch_us(sold_at) AS delay FROM s)
SELECT CAST(sold_at AS DATE) AS day, count(*) AS n_sales,
       count(*) FILTER (WHERE delay > 86400000000) AS n_late,
       coalesce(sum(amount) FILTER (WHERE delay > 86400000000), 0.0) AS late_amount,
       max(delay) / 3.6e9 AS max_delay_hours
FROM d GROUP BY 1
