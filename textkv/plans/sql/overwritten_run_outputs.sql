-- Runs whose output a later run wrote to as well, and whether one of those started before the run ended.
WITH r AS (SELECT run_id, submitted_at, ended_at,
                  CASE WHEN output <> '' THEN output ELSE regexp_replace(staging_location, '/$', '') || '/counts.txt' END AS output
           FROM job_runs)
SELECT a.run_id, a.output, first(b.run_id ORDER BY b.submitted_at, b.run_id) AS next_run_id, count(*) AS n_later,
       bool_or(a.ended_at IS NULL OR b.submitted_at < a.ended_at) AS overlaps
FROM r a JOIN r b ON a.output = b.output AND (a.submitted_at, a.run_id) < (b.submitted_at, b.run_id)
GROUP BY 1, 2
