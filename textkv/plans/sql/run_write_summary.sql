-- Per run with attempts: keys attempted, finalized, finalized twice or more, leftovers.
WITH a AS (SELECT DISTINCT * FROM write_attempts),
k AS (SELECT run_id, data_key, count(*) FILTER (WHERE state = 'final') AS finals,
             count(*) FILTER (WHERE state = 'temp') AS temps, count(*) FILTER (WHERE state = 'failed') AS fails
      FROM a GROUP BY 1, 2),
r AS (SELECT run_id, count(*) AS n_keys, count(*) FILTER (WHERE finals >= 1) AS n_final_keys,
             count(*) FILTER (WHERE finals >= 2) AS n_multi_final, CAST(sum(temps) AS BIGINT) AS n_temp,
             CAST(sum(fails) AS BIGINT) AS n_failed FROM k GROUP BY 1)
SELECT r.run_id, j.job_name, j.status, n_keys, n_final_keys, n_multi_final, n_temp, n_failed,
       n_final_keys = n_keys AS complete
FROM r JOIN job_runs j USING (run_id)
