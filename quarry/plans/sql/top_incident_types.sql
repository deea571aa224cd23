-- The three primary types with the most distinct incidents at RESIDENCE.
SELECT primary_type AS Crime_Type, count(DISTINCT id)::BIGINT AS Number_Of_Incidents
FROM crime_incidents WHERE location_description = 'RESIDENCE'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 3
