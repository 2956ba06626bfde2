-- Sellers by the week of their first sale, and how many of them sell in each later week.
WITH a AS (SELECT DISTINCT person, CAST(date_trunc('week', CAST(sold_at AS DATE)) AS DATE) AS week
           FROM sales_records WHERE person IS NOT NULL),
f AS (SELECT person, min(week) AS cohort_week FROM a GROUP BY ALL),
c AS (SELECT cohort_week, count(*) AS n_sellers FROM f GROUP BY ALL),
g AS (SELECT *, unnest(range(0, 1 + (SELECT max(week) FROM a) - cohort_week, 7)) // 7 AS week_no FROM c),
n AS (SELECT cohort_week, (week - cohort_week) // 7 AS week_no, count(*) AS n FROM a JOIN f USING (person) GROUP BY ALL)
SELECT cohort_week, week_no, n_sellers, coalesce(n, 0) AS n_active, coalesce(n, 0) / n_sellers AS share
FROM g LEFT JOIN n USING (cohort_week, week_no)
