-- One row per record_id with its fields and earliest arrival.
SELECT record_id, any_value(person) AS person, any_value(amount) AS amount,
       timezone('UTC', any_value(sold_at)) AS sold_at, timezone('UTC', min(loaded_at)) AS loaded_at
FROM sales_records GROUP BY record_id
