-- Every version of each incident with the period in which it was the current one.
WITH v AS (
  SELECT DISTINCT ON (id, updated_on) id, updated_on, primary_type, arrest,
         strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS updated
  FROM crime_incidents ORDER BY id, updated_on, primary_type, arrest
)
SELECT id, row_number() OVER w AS version, updated_on AS valid_from, lead(updated_on) OVER w AS valid_to, primary_type, arrest
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated)
