-- Monthly open, close, range, volume and trading days per ticker.
WITH l AS (
  SELECT DISTINCT value FROM quote_lines
), s AS (
  SELECT string_split(regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g'), ',') AS f FROM l
), v AS (
  SELECT f[1] AS stockticker, f[2] AS transactiondate, try_strptime(f[2], '%Y%m%d')::DATE AS day,
         f[3]::FLOAT AS o, f[4]::FLOAT AS h, f[5]::FLOAT AS lo, f[6]::FLOAT AS c, f[7]::BIGINT AS volume
  FROM s
  WHERE len(f) = 7 AND f[1] <> '' AND regexp_matches(f[2], '^[0-9]{8}$')
    AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
    AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND regexp_matches(f[7], '^[+-]?[0-9]+$') AND try_cast(f[7] AS BIGINT) IS NOT NULL
)
SELECT stockticker, (year(day) * 100 + month(day))::INTEGER AS month,
       count(DISTINCT transactiondate)::BIGINT AS trading_days,
       arg_min(o, (day, o)) AS first_open, arg_max(c, (day, c)) AS last_close,
       max(h) AS high, min(lo) AS low, sum(volume)::BIGINT AS volume
FROM v GROUP BY 1, 2
