-- Streamed incident rows per month and primary type (same result as the batch report).
WITH d AS (
  SELECT DISTINCT * FROM crime_incidents
), m AS (
  SELECT primary_type,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN try_cast(substr(date, 7, 4) || '-' || substr(date, 1, 2) || '-' || substr(date, 4, 2) AS DATE) END AS day
  FROM d
)
SELECT (year(day) * 100 + month(day))::INTEGER AS month, count(*)::BIGINT AS count,
       primary_type AS type
FROM m WHERE day IS NOT NULL GROUP BY 1, 3
