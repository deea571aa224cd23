-- Each ticker's largest percentage fall from its highest close so far, with the dates of both.
WITH s AS (
  SELECT string_split(regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g'), ',') AS f FROM quote_lines
), v AS (
  SELECT f[1] AS stockticker, try_strptime(f[2], '%Y%m%d')::DATE AS day, f[6]::DECIMAL(18,6) AS c
  FROM s
  WHERE len(f) = 7 AND f[1] <> '' AND regexp_matches(f[2], '^[0-9]{8}$')
    AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
    AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[7], '^[+-]?[0-9]+$') AND try_cast(f[7] AS BIGINT) IS NOT NULL
), d AS (
  SELECT stockticker, day, (max(c) * 1000000)::HUGEINT AS close FROM v WHERE c > 0 GROUP BY 1, 2
), p AS (
  SELECT *, max(close) OVER (PARTITION BY stockticker ORDER BY day) AS peak FROM d
), r AS (
  SELECT *, row_number() OVER (PARTITION BY stockticker ORDER BY (close * 1000000000000000000) // peak, day) AS rn FROM p
)
SELECT r.stockticker, 100.0 * (r.peak - r.close)::DOUBLE / r.peak::DOUBLE AS fall_pct, min(d.day) AS peak_date, r.day AS low_date
FROM r JOIN d ON d.stockticker = r.stockticker AND d.close = r.peak
WHERE rn = 1 GROUP BY ALL
