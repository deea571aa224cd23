-- The five words of each record with the highest frequency times inverse record frequency.
WITH w AS (
  SELECT key, unnest(string_split(value, ' ')) AS word FROM (SELECT DISTINCT * FROM text_records) WHERE value IS NOT NULL
), t AS (SELECT key, word, count(*) AS times FROM w WHERE word <> '' GROUP BY 1, 2),
s AS (
  SELECT key, word, times * ln((SELECT count(DISTINCT key) FROM t)::DOUBLE / count(*) OVER (PARTITION BY word)) AS score FROM t
), p AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY round(score, 6) DESC, word) AS position FROM s WHERE score > 0
)
SELECT key, position::INTEGER AS position, word, score FROM p WHERE position <= 5
