-- Adjacent word pairs, ignoring case, with a log-likelihood ratio of at least 10.83.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
ws AS (SELECT regexp_extract_all(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zA-Z'']+') AS ws
       FROM lines WHERE line IS NOT NULL),
p AS (SELECT unnest(list_slice(ws, 1, len(ws) - 1)) AS a, unnest(list_slice(ws, 2, len(ws))) AS b FROM ws WHERE len(ws) >= 2),
c AS (SELECT a, b, count(*) AS k FROM p GROUP BY a, b),
t AS (SELECT a, b, k, CAST(sum(k) OVER (PARTITION BY a) AS DOUBLE) AS r, CAST(sum(k) OVER (PARTITION BY b) AS DOUBLE) AS s,
             CAST(sum(k) OVER () AS DOUBLE) AS n FROM c),
g AS (SELECT a, b, k, r * s / n AS e, 2 * (k * ln(k / (r * s / n))
        + CASE WHEN r > k THEN (r - k) * ln((r - k) / (r * (n - s) / n)) ELSE 0 END
        + CASE WHEN s > k THEN (s - k) * ln((s - k) / ((n - r) * s / n)) ELSE 0 END
        + CASE WHEN n - r - s + k > 0 THEN (n - r - s + k) * ln((n - r - s + k) / ((n - r) * (n - s) / n)) ELSE 0 END) AS score FROM t)
SELECT a AS first_word, b AS second_word, k AS count, e AS expected, score FROM g WHERE k >= 5 AND k > e AND score >= 10.83
