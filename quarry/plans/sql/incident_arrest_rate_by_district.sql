-- Arrest rate per district and year over the latest version of each incident.
WITH v AS (
  SELECT district, year, arrest,
         row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) AS rn
  FROM crime_incidents
)
SELECT district, year, count(*)::BIGINT AS incidents, count(*) FILTER (WHERE arrest = 'true')::BIGINT AS arrests,
       round(100 * (count(*) FILTER (WHERE arrest = 'true'))::DECIMAL(38,6) / count(*), 2)::DECIMAL(5,2) AS arrest_pct
FROM v WHERE rn = 1 GROUP BY ALL
