-- Words one change away from a word at least 100 times as frequent, with the most frequent such word.
WITH lines AS (SELECT DISTINCT file_id, line_no, line, read_at FROM text_lines),
words AS (SELECT file_id, CAST(date_trunc('week', CAST(read_at AS DATE)) AS DATE) AS week,
                 unnest(regexp_extract_all(line, '[a-z'']+')) AS word
          FROM (SELECT * REPLACE (translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line) FROM lines)),
c AS (SELECT word, count(*) AS n FROM words GROUP BY ALL)
SELECT a.word, a.n AS count, b.word AS suggestion, b.n AS suggestion_count
FROM c a JOIN c b ON b.n >= 100 * a.n AND abs(length(a.word) - length(b.word)) <= 1
WHERE length(a.word) >= 4 AND damerau_levenshtein(a.word, b.word) = 1
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.n DESC, b.word) = 1
