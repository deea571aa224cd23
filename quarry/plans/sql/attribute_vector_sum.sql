-- Element-wise sums of [finishing, shot_power, acceleration] per player.
SELECT player_api_id, [sum(finishing), sum(shot_power), sum(acceleration)]::DOUBLE[] AS totals
FROM player_attributes
WHERE finishing IS NOT NULL AND shot_power IS NOT NULL AND acceleration IS NOT NULL
GROUP BY 1
