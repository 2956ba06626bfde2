-- Term frequency times natural-log inverse document frequency per file and word.
WITH lines AS (SELECT DISTINCT file_id, line_no, line FROM text_lines),
words AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM lines),
c AS (SELECT file_id, word, count(*) AS c FROM words GROUP BY file_id, word),
m AS (SELECT file_id, sum(c) AS m FROM c GROUP BY file_id),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
n AS (SELECT count(DISTINCT file_id) AS n FROM c)
SELECT c.file_id, c.word, c.c / m.m AS tf, ln(n.n / d.df) AS idf, (c.c / m.m) * ln(n.n / d.df) AS score
FROM c JOIN m USING (file_id) JOIN d USING (word), n
