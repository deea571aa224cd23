-- Per ticker and trading day: the day's largest close, the previous trading day's close, change in percent.
WITH l AS (
  SELECT DISTINCT value FROM quote_lines
), s AS (
  SELECT string_split(regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g'), ',') AS f FROM l
), v AS (
  SELECT f[1] AS stockticker, try_strptime(f[2], '%Y%m%d')::DATE AS day, f[6]::FLOAT AS c
  FROM s
  WHERE len(f) = 7 AND f[1] <> '' AND regexp_matches(f[2], '^[0-9]{8}$')
    AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
    AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[7], '^[+-]?[0-9]+$') AND try_cast(f[7] AS BIGINT) IS NOT NULL
), d AS (
  SELECT stockticker, day, max(c) AS close FROM v GROUP BY 1, 2
), p AS (
  SELECT *, lag(close) OVER (PARTITION BY stockticker ORDER BY day) AS previous_close FROM d
)
SELECT stockticker, day, close, previous_close,
       (close::DOUBLE - previous_close::DOUBLE) * 100.0 / NULLIF(previous_close::DOUBLE, 0.0) AS change_pct
FROM p
