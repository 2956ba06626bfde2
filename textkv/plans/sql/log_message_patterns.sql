-- Log lines by level and message pattern, with their times and the hour with most of them.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
p AS (SELECT regexp_extract(line, '(?s)^([0-9]{4})-([0-9]{3}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([A-Za-z]+) (.+)$',
                            ['year', 'day', 'time', 'level', 'message']) AS x FROM lines),
t AS (SELECT upper(x.level) AS level, regexp_replace(x.message, '[0-9]+', '#', 'g') AS pattern,
             try_cast(x.year || '-01-01' AS DATE) + CAST(x.day AS INTEGER) - 1 AS date, x.year AS year,
             try_cast(x.time AS TIME) AS time
      FROM p WHERE x.year <> ''),
a AS (SELECT level, pattern, date + time AS moment FROM t WHERE time IS NOT NULL AND year(date) = CAST(year AS INTEGER)),
h AS (SELECT level, pattern, date_trunc('hour', moment) AS hour, count(*) AS n, min(moment) AS first_at, max(moment) AS last_at
      FROM a GROUP BY ALL)
SELECT level, pattern, sum(n) AS n, min(first_at) AS first_at, max(last_at) AS last_at,
       first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_n
FROM h GROUP BY level, pattern
