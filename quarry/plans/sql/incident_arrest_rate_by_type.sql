-- Arrest rate per primary type over the latest version of each incident.
WITH v AS (
  SELECT id, primary_type, arrest,
         row_number() OVER (PARTITION BY id
                            ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) AS rn
  FROM crime_incidents
), c AS (SELECT * FROM v WHERE rn = 1)
SELECT primary_type, count(*)::BIGINT AS incidents,
       count(*) FILTER (WHERE arrest = 'true')::BIGINT AS arrests,
       round(100 * (count(*) FILTER (WHERE arrest = 'true'))::DECIMAL(38,6) / count(*), 2)::DECIMAL(5,2) AS arrest_pct
FROM c GROUP BY 1
