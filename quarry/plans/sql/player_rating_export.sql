-- Overall ratings of 2016 from complete attribute rows.
SELECT player_api_id, overall_rating FROM player_attributes
WHERE COLUMNS(*) IS NOT NULL AND starts_with(date, '2016')
