-- Outputs whose latest successful run has input files modified after it was submitted.
WITH runs AS (
  SELECT run_id, submitted_at, regexp_replace(input_pattern, '^\s+|\s+$', '', 'g') AS input,
         CASE WHEN output IS NOT NULL AND output <> '' THEN output
              WHEN staging_location IS NOT NULL THEN regexp_replace(staging_location, '/$', '') || '/counts.txt' END AS output
  FROM job_runs WHERE lower(job_name) IN ('wordcount', 'bylength') AND lower(status) = 'succeeded'),
rx AS (SELECT *, '^' || replace(replace(regexp_replace(input, '([.^$|()\[\]{}+\\])', '\\\1', 'g'), '*', '[^/]*'), '?', '[^/]') || '$' AS re FROM runs),
m AS (SELECT rx.output, rx.run_id, rx.submitted_at, f.modified_at FROM rx JOIN text_files f ON regexp_full_match(f.path, rx.re)
      WHERE rx.output IS NOT NULL),
best AS (SELECT *, rank() OVER (PARTITION BY output ORDER BY submitted_at DESC, run_id DESC) AS r FROM m)
SELECT output, run_id, count(*) AS n_files, count(*) FILTER (modified_at > submitted_at) AS n_newer,
       timezone('UTC', max(modified_at) FILTER (modified_at > submitted_at)) AS newest_at
FROM best WHERE r = 1 GROUP BY output, run_id HAVING count(*) FILTER (modified_at > submitted_at) > 0
