-- Sorted distinct primary types per location description.
SELECT location_description,
       list_sort(list(DISTINCT primary_type) FILTER (WHERE primary_type IS NOT NULL)) AS types,
       count(DISTINCT primary_type)::INTEGER AS n_types
FROM crime_incidents WHERE location_description IS NOT NULL GROUP BY 1
