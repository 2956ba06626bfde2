-- The ten files that match each search best, by the summed tf-idf of its distinct words.
WITH lines AS (SELECT DISTINCT file_id, line_no, line, read_at FROM text_lines),
words AS (SELECT file_id, CAST(date_trunc('week', CAST(read_at AS DATE)) AS DATE) AS week,
                 unnest(regexp_extract_all(line, '[a-z'']+')) AS word
          FROM (SELECT * REPLACE (translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line) FROM lines)),
searches AS (SELECT unnest(['export tool', 'Rights reserved', 'tab separated values', 'don''t edit', 'upload timeout']) AS search),
asked AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[a-z'']+')) AS word FROM searches),
c AS (SELECT file_id, word, count(*) AS n FROM words GROUP BY ALL),
m AS (SELECT file_id, sum(n) AS m FROM c GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM c GROUP BY ALL),
s AS (SELECT search, file_id, sum(n) AS n_hits, sum(n / m * ln((SELECT count(*) FROM m) / df)) AS score
      FROM asked JOIN c USING (word) JOIN m USING (file_id) JOIN d USING (word) GROUP BY ALL)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 12) DESC, file_id) AS rank,
       file_id, path, n_hits, score
FROM s LEFT JOIN text_files USING (file_id) WHERE score > 0 QUALIFY rank <= 10
