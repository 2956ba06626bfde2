-- Per week, the ten words whose share of all words rose most against the week before.
WITH lines AS (SELECT DISTINCT file_id, line_no, line, read_at FROM text_lines),
words AS (SELECT file_id, CAST(date_trunc('week', CAST(read_at AS DATE)) AS DATE) AS week,
                 unnest(regexp_extract_all(line, '[a-z'']+')) AS word
          FROM (SELECT * REPLACE (translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line) FROM lines)),
c AS (SELECT week, word, count(*) AS n FROM words GROUP BY ALL),
t AS (SELECT week, sum(n) AS total FROM c GROUP BY ALL),
r AS (SELECT c.week, c.word, c.n, coalesce(p.n, 0) AS pn, t.total, pt.total AS ptotal,
             CAST(c.n AS HUGEINT) * pt.total - CAST(coalesce(p.n, 0) AS HUGEINT) * t.total AS by_
      FROM c JOIN t USING (week) JOIN t pt ON pt.week = c.week - 7
      LEFT JOIN c p ON p.word = c.word AND p.week = c.week - 7)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY by_ DESC, word) AS rank, word, n AS count,
       pn AS prev_count, n / total - pn / ptotal AS rise
FROM r WHERE by_ > 0 QUALIFY rank <= 10
