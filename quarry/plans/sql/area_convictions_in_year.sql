-- Total convictions per borough in 2014.
SELECT borough, coalesce(sum(value), 0)::BIGINT AS convictions
FROM area_crime WHERE year = 2014 GROUP BY 1
