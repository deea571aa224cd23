-- Convictions per month of 2014 and each month's share of the year.
WITH m AS (SELECT month, sum(value)::BIGINT AS convictions FROM area_crime WHERE year = 2014 GROUP BY 1),
     t AS (SELECT sum(value) AS total FROM area_crime WHERE year = 2014)
SELECT month, convictions,
       CASE WHEN total = 0 THEN NULL
            ELSE round(100 * convictions::DECIMAL(38,6) / total, 2)::DECIMAL(5,2) END AS percent
FROM m, t
