-- Per (run, key) with a final row: the chosen final row and what it supersedes.
WITH a AS (SELECT DISTINCT * FROM write_attempts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, data_key
                     ORDER BY (state = 'final') DESC, attempt DESC, written_at DESC, result_id) AS rn,
                  count(*) FILTER (WHERE state = 'final') OVER (PARTITION BY run_id, data_key) AS n_final,
                  count(*) OVER (PARTITION BY run_id, data_key) - 1 AS superseded
           FROM a)
SELECT run_id, data_key, result_id, uid, final_path, n_lines, n_final, superseded
FROM ranked WHERE rn = 1 AND n_final > 0
