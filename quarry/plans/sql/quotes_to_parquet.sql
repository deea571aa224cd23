-- Valid stock quote lines parsed into typed rows, repeated lines kept.
WITH s AS (
  SELECT string_split(regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g'), ',') AS f FROM quote_lines
)
SELECT f[1] AS stockticker, f[2] AS transactiondate, f[3]::FLOAT AS openprice,
       f[4]::FLOAT AS highprice, f[5]::FLOAT AS lowprice, f[6]::FLOAT AS closeprice,
       f[7]::BIGINT AS volume
FROM s
WHERE len(f) = 7 AND f[1] <> '' AND regexp_matches(f[2], '^[0-9]{8}$')
  AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
  AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
  AND regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
  AND regexp_matches(f[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
  AND regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
  AND regexp_matches(f[7], '^[+-]?[0-9]+$') AND try_cast(f[7] AS BIGINT) IS NOT NULL
