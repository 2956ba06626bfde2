-- Each person's sales in order of sale, numbered, with the running balance.
WITH s AS (SELECT DISTINCT record_id, person, sold_at,
                  CASE WHEN isfinite(amount) THEN CAST(round(amount, 2) AS DECIMAL(18, 2)) END AS amount
           FROM sales_records WHERE person IS NOT NULL)
SELECT record_id, person, row_number() OVER w AS entry_no, timezone('UTC', sold_at) AS sold_at, amount,
       coalesce(sum(amount) OVER w, 0) AS balance
FROM s WINDOW w AS (PARTITION BY person ORDER BY sold_at, record_id ROWS UNBOUNDED PRECEDING)
