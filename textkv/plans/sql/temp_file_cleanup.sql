-- Temporary paths of finished runs that no running run shares, with their rows and whether one was finalized.
WITH a AS (SELECT w.*, lower(j.status) = 'running' AS running
           FROM (SELECT DISTINCT * FROM write_attempts) w JOIN job_runs j USING (run_id))
SELECT run_id, temp_path, count(*) AS n_rows, bool_or(state = 'final') AS has_final
FROM a WHERE NOT running AND temp_path NOT IN (SELECT temp_path FROM a WHERE running) GROUP BY 1, 2
