-- Distinct current incidents per location and month beside the previous month's count.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) AS rn
  FROM crime_incidents
), c AS (
  SELECT location_description,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              THEN try_cast(substr(date, 7, 4) || '-' || substr(date, 1, 2) || '-' || substr(date, 4, 2) AS DATE) END AS day
  FROM v WHERE rn = 1
), m AS (
  SELECT location_description, (year(day) * 100 + month(day))::INTEGER AS month, count(*)::BIGINT AS incidents
  FROM c WHERE location_description IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
)
SELECT a.location_description, a.month, a.incidents, b.incidents AS previous_incidents,
       a.incidents - b.incidents AS change
FROM m a LEFT JOIN m b ON a.location_description = b.location_description
 AND (b.month // 100) * 12 + b.month % 100 = (a.month // 100) * 12 + a.month % 100 - 1
