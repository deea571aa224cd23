-- Per primary type of the latest versions: incidents and whole days from date to latest update.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) AS rn
  FROM crime_incidents
), c AS (
  SELECT primary_type,
         (strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')::DATE
          - CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                 THEN try_cast(substr(date, 7, 4) || '-' || substr(date, 1, 2) || '-' || substr(date, 4, 2) AS DATE) END
         ) AS delay
  FROM v WHERE rn = 1
)
SELECT primary_type, count(*)::BIGINT AS incidents, avg(delay)::DOUBLE AS avg_delay_days,
       max(delay)::INTEGER AS max_delay_days
FROM c GROUP BY 1
