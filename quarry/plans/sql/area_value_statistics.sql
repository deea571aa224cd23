-- Count, mean, sample standard deviation, min and max of value and year.
SELECT 'value' AS "column", count(value)::BIGINT AS count, avg(value)::DOUBLE AS mean,
       stddev_samp(value)::DOUBLE AS stddev, min(value)::DOUBLE AS min, max(value)::DOUBLE AS max
FROM area_crime
UNION ALL
SELECT 'year', count(year)::BIGINT, avg(year)::DOUBLE, stddev_samp(year)::DOUBLE,
       min(year)::DOUBLE, max(year)::DOUBLE
FROM area_crime
