-- Word-count runs: trimmed input glob, resolved output, matched files, first error.
WITH runs AS (
  SELECT run_id, regexp_replace(input_pattern, '^\s+|\s+$', '', 'g') AS input,
         CASE WHEN output IS NOT NULL AND output <> '' THEN output
              WHEN staging_location IS NOT NULL THEN regexp_replace(staging_location, '/$', '') || '/counts.txt' END AS output
  FROM job_runs WHERE lower(job_name) = 'wordcount'),
rx AS (SELECT *, '^' || replace(replace(regexp_replace(input, '([.^$|()\[\]{}+\\])', '\\\1', 'g'), '*', '[^/]*'), '?', '[^/]') || '$' AS re FROM runs),
m AS (SELECT rx.run_id, f.file_id FROM rx JOIN text_files f ON regexp_full_match(f.path, rx.re)),
res AS (SELECT r.run_id, r.input, r.output,
               CASE WHEN r.input IS NULL THEN NULL ELSE (SELECT count(*) FROM m WHERE m.run_id = r.run_id) END AS n_files
        FROM runs r),
err AS (SELECT *, CASE WHEN input IS NULL THEN 'missing input' WHEN output IS NULL THEN 'missing output'
                       WHEN n_files = 0 THEN 'no match' END AS error FROM res)
SELECT run_id, input, output, n_files, error FROM err
