-- The latest version of each incident, all columns as stored.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) AS rn
  FROM crime_incidents) WHERE rn = 1
