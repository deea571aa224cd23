-- Mean rating per player and year beside the previous year's mean.
WITH y AS (SELECT player_api_id, try_cast(substr(date, 1, 4) AS INTEGER) AS year,
                  avg(overall_rating) AS avg_rating
           FROM player_attributes WHERE overall_rating IS NOT NULL GROUP BY 1, 2)
SELECT y.player_api_id, y.year, y.avg_rating, p.avg_rating AS previous_avg,
       y.avg_rating - p.avg_rating AS change
FROM y LEFT JOIN y p ON p.player_api_id = y.player_api_id AND p.year = y.year - 1
