-- Flight rows, airline rows and total distance.
SELECT count(*)::BIGINT AS flights, (SELECT count(*) FROM airlines)::BIGINT AS airlines,
       sum(distance)::DOUBLE AS total_distance
FROM flights
