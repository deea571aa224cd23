-- Each borough's convictions and percentage of all convictions.
WITH b AS (SELECT borough, sum(value)::BIGINT AS convictions FROM area_crime GROUP BY 1),
     t AS (SELECT sum(value) AS total FROM area_crime)
SELECT borough, convictions,
       CASE WHEN total = 0 THEN NULL
            ELSE round(100 * convictions::DECIMAL(38,6) / total, 2)::DECIMAL(5,2) END AS percent
FROM b, t
