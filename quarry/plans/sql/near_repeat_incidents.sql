-- Per current incident with whole-number coordinates: others of its type within 1000 units in the 14 days before.
WITH v AS (
  SELECT id, primary_type, date, x_coordinate, y_coordinate,
         row_number() OVER (PARTITION BY id ORDER BY strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) AS rn
  FROM crime_incidents
), c AS (
  SELECT id, primary_type, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS at, x_coordinate::BIGINT AS x, y_coordinate::BIGINT AS y
  FROM v WHERE rn = 1 AND regexp_full_match(x_coordinate, '[+-]?[0-9]+') AND regexp_full_match(y_coordinate, '[+-]?[0-9]+')
)
SELECT a.id, a.primary_type, count(b.id) AS earlier_nearby
FROM c a LEFT JOIN c b ON b.primary_type = a.primary_type AND b.at < a.at AND b.at >= a.at - INTERVAL 14 DAY
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000
GROUP BY 1, 2
