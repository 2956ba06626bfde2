-- For stopped or failed route exports, the keys without a final attempt.
WITH a AS (SELECT DISTINCT * FROM write_attempts),
runs AS (SELECT run_id FROM job_runs WHERE lower(job_name) = 'route-export' AND lower(status) IN ('stopped', 'failed')),
keys AS (SELECT DISTINCT route_key FROM routed_records WHERE route_key IS NOT NULL)
SELECT runs.run_id, keys.route_key FROM runs, keys
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.run_id = runs.run_id AND a.data_key = keys.route_key AND a.state = 'final')
