-- Occurrences of each space-separated word over keys and values of distinct records.
WITH r AS (SELECT DISTINCT * FROM text_records),
w AS (
  SELECT unnest(string_split(key, ' ')) AS word FROM r
  UNION ALL
  SELECT unnest(string_split(value, ' ')) FROM r WHERE value IS NOT NULL
)
SELECT word, count(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY 1
