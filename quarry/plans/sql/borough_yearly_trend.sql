-- Convictions per borough and year beside the previous year's total.
WITH y AS (SELECT borough, year, sum(value)::BIGINT AS convictions
           FROM area_crime WHERE borough IS NOT NULL GROUP BY 1, 2)
SELECT y.borough, y.year, y.convictions, p.convictions AS previous_convictions,
       y.convictions - p.convictions AS change
FROM y LEFT JOIN y p ON p.borough = y.borough AND p.year = y.year - 1
