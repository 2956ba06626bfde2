-- Per feed and UTC arrival day: rows, distinct records or lines, repeats.
WITH r AS (
  SELECT 'sales' AS feed, CAST(loaded_at AS DATE) AS day, CAST(record_id AS VARCHAR) AS id FROM sales_records
  UNION ALL
  SELECT 'lines', CAST(read_at AS DATE), CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) FROM text_lines)
SELECT feed, day, count(*) AS n_rows, count(DISTINCT id) AS n_distinct, count(*) - count(DISTINCT id) AS n_repeats
FROM r GROUP BY 1, 2
