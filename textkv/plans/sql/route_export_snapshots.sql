-- For each week with records and each key so far: the last week in which the key changed, and its lines by then.
WITH r AS (SELECT route_key, len(payload) - len(replace(payload, chr(10), '')) + 1 AS n,
                  CAST(date_trunc('week', timezone('UTC', emitted_at)) AS DATE) AS week
           FROM routed_records WHERE route_key IS NOT NULL AND payload IS NOT NULL)
SELECT w.week, r.route_key, max(r.week) AS written_week, CAST(sum(r.n) AS BIGINT) AS n_lines
FROM (SELECT DISTINCT week FROM r) w JOIN r ON r.week <= w.week GROUP BY w.week, r.route_key
