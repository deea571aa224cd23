-- Players whose 2016 striker grade (finishing, shot power, acceleration 1:2:1) exceeds 70.
WITH a AS (
  SELECT * FROM player_attributes
  WHERE COLUMNS(*) IS NOT NULL AND substr(date, 1, 4) = '2016'
), g AS (
  SELECT player_api_id, (avg(finishing) + 2 * avg(shot_power) + avg(acceleration)) / 4 AS striker_grade
  FROM a GROUP BY 1
  HAVING sum(finishing) + 2 * sum(shot_power) + sum(acceleration) > 280 * count(*)
), p AS (
  SELECT * FROM players WHERE player_api_id IS NOT NULL AND player_name IS NOT NULL
    AND birthday IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
)
SELECT g.player_api_id, p.player_name, g.striker_grade FROM g JOIN p USING (player_api_id)
