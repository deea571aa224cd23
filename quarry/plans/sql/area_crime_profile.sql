-- Rows and total convictions per borough.
SELECT borough, count(*)::BIGINT AS rows, coalesce(sum(value), 0)::BIGINT AS convictions
FROM area_crime GROUP BY 1
